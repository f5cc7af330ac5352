WITH {{target_registry}}
SELECT * FROM target_reg
