SELECT true AS valid, CAST([] AS VARCHAR[]) AS missing_required_cols, count(*) AS row_count FROM case_metadata
