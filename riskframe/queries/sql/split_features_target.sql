SELECT * EXCLUDE (defaulted), defaulted AS label FROM ${clean_loans}
