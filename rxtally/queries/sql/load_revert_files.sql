SELECT * FROM loaded_reverts
