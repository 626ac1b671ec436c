"""DuckDB reference queries that the tests use to validate the patient Spark jobs."""

PERSON_COLUMNS = "row_id, vorname, nachname, geburtsdatum, alter_jahre"
SLICED_COLUMNS = "hausarzt, groesse_cm, gewicht_kg, raucher, allergien, letztes_ekg, bmi, familienstand"

PATIENT_CTES = """
WITH aged AS (
    SELECT *, (2026 - year(geburtsdatum))::INT AS alter_jahre,
        CASE WHEN alter_jahre >= 65 THEN 'Senior' WHEN alter_jahre >= 18 THEN 'Erwachsen'
            WHEN alter_jahre < 18 THEN 'Kind' END AS altersgruppe
    FROM patients
), measured AS (
    SELECT * REPLACE (CASE WHEN NOT isnan(bmi) THEN bmi END AS bmi) FROM aged
), age_group_means AS (
    SELECT altersgruppe, avg(groesse_cm) AS groesse_cm_mean, avg(gewicht_kg) AS gewicht_kg_mean
    FROM aged WHERE altersgruppe IS NOT NULL GROUP BY 1
)"""

TABLE_PROFILE = """
WITH described AS (
    SELECT column_name, (row_number() OVER () - 1)::INT AS column_position,
        replace(lower(column_type), 'varchar', 'string') AS data_type
    FROM (DESCRIBE SELECT * EXCLUDE (row_id) FROM patients)
), counted AS (
    SELECT count(COLUMNS(*)) FROM (SELECT * REPLACE (CASE WHEN NOT isnan(bmi) THEN bmi END AS bmi) FROM patients)
)
SELECT *, (SELECT count(*) FROM patients) AS row_count
FROM described JOIN (UNPIVOT counted ON COLUMNS(*) INTO NAME column_name VALUE non_null_count) USING (column_name)"""

AGE_BMI_CLASSES = f"""{PATIENT_CTES}
SELECT {PERSON_COLUMNS}, geschlecht, raucher, bmi,
    CASE WHEN isnan(bmi) THEN NULL WHEN bmi >= 30 THEN 'Adipositas' WHEN bmi >= 25 THEN 'Übergewicht'
        WHEN bmi >= 18.5 THEN 'Normalgewicht' WHEN bmi < 18.5 THEN 'Untergewicht' END AS bmi_klasse,
    altersgruppe
FROM aged"""

YOUNG_NONSMOKING_WOMEN = f"""{PATIENT_CTES}
SELECT {PERSON_COLUMNS}, geschlecht, raucher FROM aged
WHERE alter_jahre >= 18 AND alter_jahre < 30 AND geschlecht = 'weiblich' AND NOT raucher"""

NORMAL_WEIGHT_BY_AGE = f"""{PATIENT_CTES}
SELECT {PERSON_COLUMNS}, bmi, row_number() OVER (ORDER BY alter_jahre DESC NULLS LAST, row_id) AS "position",
    CASE WHEN altersgruppe = 'Erwachsen'
        THEN row_number() OVER (PARTITION BY altersgruppe ORDER BY alter_jahre DESC, row_id) END AS adult_position
FROM measured WHERE bmi >= 18.5 AND bmi < 25"""

CHILDREN_BY_BLOOD_GROUP = f"""{PATIENT_CTES}
SELECT {PERSON_COLUMNS}, blutgruppe FROM aged WHERE alter_jahre < 18 AND blutgruppe IN ('0+', 'AB+')"""

MEN_OVER_BMI_30 = f"""{PATIENT_CTES}
SELECT {PERSON_COLUMNS}, geschlecht, bmi FROM measured WHERE geschlecht = 'männlich' AND bmi > 30"""

STATS_BY_SEX_AND_SMOKING = f"""{PATIENT_CTES}
SELECT geschlecht, raucher,
    avg(groesse_cm) AS groesse_cm_mean, stddev_samp(groesse_cm) AS groesse_cm_std,
    min(groesse_cm) AS groesse_cm_min, max(groesse_cm) AS groesse_cm_max,
    avg(gewicht_kg) AS gewicht_kg_mean, stddev_samp(gewicht_kg) AS gewicht_kg_std,
    min(gewicht_kg) AS gewicht_kg_min, max(gewicht_kg) AS gewicht_kg_max,
    avg(bmi) AS bmi_mean, stddev_samp(bmi) AS bmi_std, min(bmi) AS bmi_min, max(bmi) AS bmi_max
FROM measured WHERE geschlecht IS NOT NULL AND raucher IS NOT NULL GROUP BY 1, 2"""

CHOSEN_STATS_BY_SEX_AND_SMOKING = f"""
SELECT geschlecht, raucher, groesse_cm_mean, gewicht_kg_mean, bmi_max FROM ({STATS_BY_SEX_AND_SMOKING})"""

HEAVY_AGE_GROUPS = (
    f"{PATIENT_CTES} SELECT * FROM age_group_means WHERE gewicht_kg_mean > 85.1"
)

AGE_GROUP_SLICE = f"{PATIENT_CTES} SELECT * FROM age_group_means WHERE altersgruppe IN ('Erwachsen', 'Kind')"

HEAD_TAIL = """
SELECT side, (row_number() OVER (PARTITION BY side ORDER BY row_id))::INT AS "position",
    row_id, vorname, nachname, geburtsdatum
FROM (
    (SELECT 'head' AS side, * FROM patients ORDER BY row_id LIMIT 5)
    UNION ALL (SELECT 'tail', * FROM patients ORDER BY row_id DESC LIMIT 10)
)"""

LABEL_SLICE = (
    f"SELECT row_id, {SLICED_COLUMNS} FROM patients WHERE row_id BETWEEN 100 AND 200"
)

POSITION_SLICE = f"""
SELECT row_number() OVER (ORDER BY row_id) - 1 AS "position", row_id, {SLICED_COLUMNS}
FROM patients ORDER BY row_id LIMIT 100 OFFSET 100"""

LABEL_LOOKUP = f"""{PATIENT_CTES}
SELECT row_id, allergien, groesse_cm FROM aged WHERE row_id IN (5, 10) AND alter_jahre > 25"""

STUDY_SNAPSHOT = f"{PATIENT_CTES} SELECT * REPLACE (if(row_id = 5, 166, groesse_cm) AS groesse_cm) FROM aged"
