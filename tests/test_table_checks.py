"""Queries without reference SQL, checked on the test tables by round trips and brute force."""

import numpy as np
from pyspark.sql import functions as F

from linemill.plans import calls, patients
from linemill.plans.tables import line_table

KEY = b"0123456789abcdef"  # test-only key


def test_disease_counts_decrypt_to_clear_counts(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    enc = patients.disease_counts_pseudonymised_query(spark, tables, KEY)
    clear = enc.select(
        F.aes_decrypt(F.unbase64("disease"), F.lit(bytearray(KEY)), F.lit("ECB"), F.lit("PKCS")).cast("string").alias("disease"),
        "records",
        "patients",
    )
    recs = patients.parse_patient_records(line_table(spark, tables, patients.TABLE))
    want = recs.groupBy("disease").agg(F.count(F.lit(1)).alias("records"), F.count_distinct("patient_id").alias("patients"))
    assert sorted(map(tuple, clear.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_deidentified_table_round_trips(spark, data_dir):
    tables = f"{data_dir}/odd"
    lines = line_table(spark, tables, patients.TABLE)
    enc = patients.deidentify_records(lines, KEY, keep=("line_id",))
    back = enc.select(
        "line_id", "patient_id", "gender", "weight",
        *[F.aes_decrypt(F.unbase64(c), F.lit(bytearray(KEY)), F.lit("ECB"), F.lit("PKCS")).cast("string").alias(c)
          for c in patients.ENCRYPTED],
    ).select("line_id", *patients.FIELDS)
    plain = patients.parse_patient_records(lines)
    assert back.exceptAll(plain).count() == 0 and plain.exceptAll(back).count() == 0


def test_lenient_equals_strict_on_valid_times_in_utc(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    lenient = calls.heavy_callers_lenient_query(spark, tables)
    strict = calls.heavy_callers_query(spark, tables)
    assert sorted(map(tuple, lenient.collect())) == sorted(map(tuple, strict.collect()))
