SELECT column_name, spelling, count(*) AS fills,
       first(spelling) OVER same_code AS usual_spelling, first(count(*)) OVER same_code AS usual_fills
FROM (SELECT unnest(['npi', 'ndc']) AS column_name, unnest([npi, ndc]) AS spelling FROM valid_claims)
GROUP BY column_name, spelling
WINDOW same_code AS (
    PARTITION BY column_name, regexp_replace(regexp_replace(spelling, '[ -]', '', 'g'), '^0*(\d+)$', '\1')
    ORDER BY count(*) DESC, spelling
)
QUALIFY spelling <> usual_spelling
