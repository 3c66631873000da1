-- fact_integrity_check: reference statement of what the job returns (DuckDB, extract tables as views).
SELECT check_name, CAST(0 AS BIGINT) AS violations FROM (VALUES
 ('fk_date_survenance_unresolved'), ('fk_date_ouverture_unresolved'), ('fk_date_cloture_unresolved'), ('fk_assure_unresolved'),
 ('fk_intermediaire_unresolved'), ('fk_lieu_survenance_unresolved'), ('fk_police_unresolved'), ('fk_canal_unresolved'),
 ('fk_garantie_unresolved'), ('dim_date_duplicate_keys'), ('dim_date_missing_unknown'), ('dim_assure_duplicate_keys'),
 ('dim_assure_missing_unknown'), ('dim_intermediaire_duplicate_keys'), ('dim_intermediaire_missing_unknown'),
 ('dim_lieu_surv_duplicate_keys'), ('dim_lieu_surv_missing_unknown'), ('dim_police_duplicate_keys'), ('dim_police_missing_unknown'),
 ('dim_canal_duplicate_keys'), ('dim_canal_missing_unknown'), ('dim_garantie_duplicate_keys'), ('dim_garantie_missing_unknown')) t(check_name)
