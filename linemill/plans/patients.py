"""Comma-separated patient records: pseudonymisation and record checks.

Fields by position: patient_id, name, dob, phone, email, ssn, gender, disease,
weight. Empty fields keep their place (a shifted field would leave a disease in
clear text), a missing trailing field is NULL and extra fields are dropped.

Pseudonymisation replaces name, dob, phone, email, ssn and disease with
deterministic AES ciphertext under a caller-supplied 16-byte key; patient_id,
gender and weight stay readable. The key appears
neither in plans nor in logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.numbers import parse_decimal
from linemill.functions.text import split_fields
from linemill.operators.anonymity import coarsened
from linemill.operators.filters import drop_empty
from linemill.operators.spelling import one_edit_apart
from linemill.operators.transforms import encrypt_columns
from linemill.plans.tables import line_table
from linemill.sources.delimited import read_delimited
from linemill.sources.lines import read_lines
from linemill.sources.sinks import write_delimited

TABLE = "patient_lines"
FIELDS = ("patient_id", "name", "dob", "phone", "email", "ssn", "gender", "disease", "weight")
#: Fields that identify a person.
IDENTIFYING = ("patient_id", "name", "dob", "phone", "email", "ssn")
ENCRYPTED = ("name", "dob", "phone", "email", "ssn", "disease")


def parse_patient_records(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """(line_id, nine text fields): personal data in clear, meant only as input of ``deidentify_records``."""
    return read_delimited(lines, ",", FIELDS, drop_trailing_empty=False, keep=keep)


def deidentify_records(lines: DataFrame, key: bytes | str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The nine fields with the six identifying ones encrypted; one row per line, no shuffle."""
    records = parse_patient_records(lines, keep=keep)
    return encrypt_columns(records, ENCRYPTED, key).select(*keep, *FIELDS)


def disease_counts_pseudonymised(lines: DataFrame, key: bytes | str) -> DataFrame:
    """(disease, records, patients) grouped by disease ciphertext; no plaintext name leaves a task.

    The disease is encrypted before the shuffle, so clear names never reach
    shuffle files or the result.
    """
    records = parse_patient_records(lines, keep=())
    enc = encrypt_columns(records.select("patient_id", "disease"), ["disease"], key)
    return enc.groupBy("disease").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("patient_id").alias("patients"),
    )


def repeated_patient_ids(lines: DataFrame) -> DataFrame:
    """(patient_id, lines, versions) for ids on two or more lines; versions = distinct line texts."""
    ids = lines.select(F.substring_index("value", ",", 1).alias("patient_id"), "value")
    out = ids.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("value").alias("versions"),
    )
    return out.where(F.col("lines") >= 2)


def patient_empty_field_counts(lines: DataFrame) -> DataFrame:
    """(field, empty, missing): nine rows, one per field position, from a single aggregate."""
    parts = split_fields(F.col("value"), ",", drop_trailing_empty=False)
    split = lines.select(parts.alias("parts"))
    n = F.size("parts")
    aggs = []
    for i, name in enumerate(FIELDS):
        aggs.append(F.count_if(F.get(F.col("parts"), i) == "").alias(f"{name}_empty"))
        aggs.append(F.count_if(n < i + 1).alias(f"{name}_missing"))
    wide = split.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("field"), F.col(f"{name}_empty").alias("empty"), F.col(f"{name}_missing").alias("missing"))
            for name in FIELDS
        ]
    )
    return wide.select(F.inline(rows))


def run_deidentify_records(spark: SparkSession, input_path: str, output_path: str, key: bytes | str) -> None:
    """Read patient files, write comma-joined pseudonymised lines; fail if the output exists."""
    write_delimited(deidentify_records(read_lines(spark, input_path), key), output_path, ",")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_table(spark, tables_dir, TABLE)


def patient_research_extract(lines: DataFrame, key: bytes | str, encrypted: tuple[str, ...] = IDENTIFYING) -> DataFrame:
    """The nine fields with those in ``encrypted`` replaced by ciphertext; one row per line, no shuffle."""
    if unknown := set(encrypted) - set(FIELDS):
        raise ValueError(f"unknown patient fields: {sorted(unknown)}")
    return encrypt_columns(parse_patient_records(lines, keep=()), encrypted, key).select(*FIELDS)


def k_anonymous_patients(lines: DataFrame, k: int = 5) -> DataFrame:
    """(gender, birth_year_from, birth_year_to, weight_from, weight_to, disease): records for release.

    Birth year and weight are given as ranges that at least ``k`` patients of one gender share, as narrow as that
    allows. Lines without a birth year of four digits or a weight, and those of a gender with fewer
    than ``k`` patients, are withheld.
    """
    year = F.regexp_extract("dob", r"(?<![0-9])([0-9]{4})(?![0-9])", 1)
    weight = parse_decimal(F.col("weight"), "double")
    records = parse_patient_records(lines, keep=()).select(
        "patient_id", "gender", "disease", F.when(year != "", year.cast("int")).alias("birth_year"),
        F.when(~F.isnan(weight) & (F.abs(weight) != float("inf")), weight).alias("weight"),
    )
    groups = coarsened(records, "patient_id", "gender", ["birth_year", "weight"], k)
    return groups.select("gender", "birth_year_from", "birth_year_to", "weight_from", "weight_to", "disease")


def k_anonymous_patients_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return k_anonymous_patients(line_table(spark, tables_dir, TABLE))


def possible_duplicate_patients(lines: DataFrame) -> DataFrame:
    """(patient_a, patient_b, distance, same_dob): different ids with names that are equal or one typing error apart.

    All names of a patient count. ``distance`` is the smallest between any two of their names, and ``same_dob`` tells
    whether both have a line with the same birth date. A name that many patients share gives a row for each two
    of them; only different names are compared, each once.
    """
    records = parse_patient_records(lines, keep=())
    named = drop_empty(records, "name").select("patient_id", "name").distinct()
    born = drop_empty(records, "dob").select("patient_id", "dob").distinct()
    side = lambda of, as_name: named.select(F.col("patient_id").alias(of), F.col("name").alias(as_name))
    same = side("x", "a").join(side("y", "a"), "a").where("x < y").select("x", "y", F.lit(0).alias("distance"))
    near = one_edit_apart(named, "name").join(side("x", "a"), "a").join(side("y", "b"), "b").where("x != y")
    pairs = same.unionByName(near.select("x", "y", F.lit(1).alias("distance")))
    pairs = pairs.groupBy(F.least("x", "y").alias("patient_a"), F.greatest("x", "y").alias("patient_b")).agg(F.min("distance").alias("distance"))
    dob_a = born.select(F.col("patient_id").alias("patient_a"), "dob")
    dob_b = born.select(F.col("patient_id").alias("patient_b"), "dob", F.lit(True).alias("same"))
    pairs = pairs.join(dob_a, "patient_a", "left").join(dob_b, ["patient_b", "dob"], "left")
    return pairs.groupBy("patient_a", "patient_b").agg(
        F.min("distance").alias("distance"), F.coalesce(F.bool_or("same"), F.lit(False)).alias("same_dob")
    )


def possible_duplicate_patients_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return possible_duplicate_patients(line_table(spark, tables_dir, TABLE))


def parse_patient_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_patient_records(_lines(spark, tables_dir))


def deidentify_records_query(spark: SparkSession, tables_dir: str, key: bytes | str) -> DataFrame:
    return deidentify_records(line_table(spark, tables_dir, TABLE), key)


def disease_counts_pseudonymised_query(spark: SparkSession, tables_dir: str, key: bytes | str) -> DataFrame:
    return disease_counts_pseudonymised(_lines(spark, tables_dir), key)


def repeated_patient_ids_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_patient_ids(_lines(spark, tables_dir))


def patient_empty_field_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patient_empty_field_counts(_lines(spark, tables_dir))


# Reference SQL (DuckDB) ----------------------------------------------------

PARSE_PATIENT_RECORDS_SQL = """
SELECT line_id, p[1] AS patient_id, p[2] AS name, p[3] AS dob, p[4] AS phone, p[5] AS email,
       p[6] AS ssn, p[7] AS gender, p[8] AS disease, p[9] AS weight
FROM (SELECT line_id, string_split(value, ',') AS p FROM patient_lines)
"""

REPEATED_PATIENT_IDS_SQL = """
SELECT split_part(value, ',', 1) AS patient_id, count(*)::BIGINT AS lines, count(DISTINCT value)::BIGINT AS versions
FROM patient_lines GROUP BY patient_id HAVING count(*) >= 2
"""

PATIENT_EMPTY_FIELD_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS field, count(*) FILTER (WHERE p[{i + 1}] = '')::BIGINT AS empty, "
    f"count(*) FILTER (WHERE len(p) < {i + 1})::BIGINT AS missing "
    f"FROM (SELECT string_split(value, ',') AS p FROM patient_lines)"
    for i, name in enumerate(FIELDS)
)

POSSIBLE_DUPLICATE_PATIENTS_SQL = """
WITH people AS (SELECT DISTINCT p[1] AS id, p[2] AS name, p[3] AS dob FROM (SELECT string_split(value, ',') AS p FROM patient_lines)),
named AS (SELECT DISTINCT id, name FROM people WHERE name <> ''),
born AS (SELECT DISTINCT id, dob FROM people WHERE dob <> ''),
names AS (SELECT DISTINCT name, length(name) AS n FROM named),
near AS (
    SELECT a.name AS name_a, b.name AS name_b, (a.name <> b.name)::INTEGER AS distance FROM names a JOIN names b
    ON b.n BETWEEN a.n - 1 AND a.n + 1
    WHERE a.name = b.name OR (a.n = b.n AND len(list_filter(range(1, a.n + 1), lambda i: a.name[i] <> b.name[i])) = 1)
       OR (a.n = b.n + 1 AND len(list_filter(range(1, a.n + 1), lambda i: a.name[:i - 1] || a.name[i + 1:] = b.name)) > 0)
       OR (b.n = a.n + 1 AND len(list_filter(range(1, b.n + 1), lambda i: b.name[:i - 1] || b.name[i + 1:] = a.name)) > 0)
)
SELECT a.id AS patient_a, b.id AS patient_b, min(distance) AS distance,
       EXISTS (SELECT 1 FROM born x JOIN born y USING (dob) WHERE x.id = a.id AND y.id = b.id) AS same_dob
FROM near JOIN named a ON a.name = name_a JOIN named b ON b.name = name_b WHERE a.id < b.id GROUP BY a.id, b.id
"""
