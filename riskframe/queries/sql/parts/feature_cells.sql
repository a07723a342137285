SELECT id, label, feature, value
FROM ${prepare_training_matrix} UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (id, loan_id, label))))
