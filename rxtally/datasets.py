"""Input dataset definitions: fields, data types and file formats."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
NUMBER = DoubleType()
TIME = TimestampNTZType()


@dataclass(frozen=True)
class Field:
    """A required column. ``delivered_as`` is its name in the source files, if different."""

    column: str
    type: DataType
    delivered_as: str | None = None

    @property
    def name_in_files(self) -> str:
        return self.delivered_as or self.column


@dataclass(frozen=True)
class Dataset:
    """An input dataset read from ``json`` or ``csv`` files. Every field is required."""

    name: str
    file_format: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def names_in_files(self) -> list[str]:
        return [field.name_in_files for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.column, field.type) for field in self.fields]
        )

    @property
    def event_schema(self) -> StructType:
        """The schema plus ``received_at``, the arrival time of the row's delivery."""
        return self.schema.add("received_at", TIME)


_EVENT_TIME = Field("ts", TIME, delivered_as="timestamp")

PHARMACIES = Dataset("pharmacies", "csv", (Field("chain", TEXT), Field("npi", TEXT)))

PHARMACY_UPDATES = Dataset("pharmacy_updates", "csv", (*PHARMACIES.fields, _EVENT_TIME))

# The price is the total for the prescription. Quantities may be fractional (8.5 ml).
CLAIMS = Dataset(
    "claims",
    "json",
    (
        Field("id", TEXT),
        Field("npi", TEXT),
        Field("ndc", TEXT),
        Field("price", NUMBER),
        Field("quantity", NUMBER),
        _EVENT_TIME,
    ),
)

REVERTS = Dataset(
    "reverts", "json", (Field("id", TEXT), Field("claim_id", TEXT), _EVENT_TIME)
)

INPUT_DATASETS = (PHARMACIES, CLAIMS, REVERTS)
