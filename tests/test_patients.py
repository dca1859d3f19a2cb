"""Patient records: AES pseudonymisation and record checks."""

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from linemill.plans import patients
from tests.conftest import make_lines

KEY = b"0123456789abcdef"  # test-only key

# Made-up patient records for the test; none describes a real person.
RECORDS = [
    "1,Zoë,1/2/1990,555,zoe@example.org,123-45-6789,F,Asthma,60",
    "2,,1/2/1990,555,,,,Asthma,70",
    "3,Ann",
    "4," + "x" * 48 + ",d,p,e,s,M,Flu,80,extra",
]


def test_known_ciphertexts_and_positions(spark):
    out = patients.deidentify_records(make_lines(spark, RECORDS), KEY, keep=("line_id",)).orderBy("line_id").collect()
    assert out[0].name == "I0Tk4bsWCQuMyT8edIT3pg==" and out[0].disease == "jnZ8y3U9uy+l0xSyf/x8BA=="
    assert out[0].patient_id == "1" and out[0].gender == "F" and out[0].weight == "60"
    # an empty name keeps every later field in place, and is itself encrypted
    assert out[1].name == "N3Ii4GGpJMWRzZwn6hY+1A==" and out[1].disease == "jnZ8y3U9uy+l0xSyf/x8BA=="
    # missing trailing fields stay NULL
    assert out[2].dob is None and out[2].disease is None and out[2].weight is None
    # a 48-byte field gives 88 characters on one line; extra fields are dropped
    assert len(out[3].name) == 88 and "\n" not in out[3].name and out[3].weight == "80"


def test_sixteen_byte_block(spark):
    lines = make_lines(spark, ["1,sixteen-byte-txt,a,b,c,d,e,f,g"])
    row = patients.deidentify_records(lines, KEY).first()
    assert row.name == "KFGbS+2R4mEEnZNJNPMx/zdyIuBhqSTFkc2cJ+oWPtQ="


def test_decryption_restores_plaintext(spark):
    lines = make_lines(spark, RECORDS)
    enc = patients.deidentify_records(lines, KEY, keep=("line_id",))
    plain = patients.parse_patient_records(lines)
    back = enc.select(
        "line_id",
        *[F.aes_decrypt(F.unbase64(c), F.lit(bytearray(KEY)), F.lit("ECB"), F.lit("PKCS")).cast("string").alias(c)
          for c in patients.ENCRYPTED],
    )
    cols = ["line_id", *patients.ENCRYPTED]
    assert sorted(back.collect()) == sorted(plain.select(*cols).collect())


def test_bad_key_fails(spark):
    with pytest.raises(ValueError):
        patients.deidentify_records(make_lines(spark, RECORDS), b"12345")


def test_key_not_shown_in_plans(spark):
    df = patients.deidentify_records(make_lines(spark, RECORDS), KEY)
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(True)
    text = buf.getvalue()
    assert "0123456789abcdef" not in text and KEY.hex().upper() not in text.upper()


def test_disease_counts_on_ciphertext(spark):
    out = {r.disease: (r.records, r.patients) for r in patients.disease_counts_pseudonymised(make_lines(spark, RECORDS + RECORDS[:1]), KEY).collect()}
    assert out["jnZ8y3U9uy+l0xSyf/x8BA=="] == (3, 2)
    assert out[None] == (1, 1)
    assert "Asthma" not in out


def test_repeated_ids_and_empty_fields(spark):
    lines = make_lines(spark, RECORDS + [RECORDS[0], "1,Other"])
    rep = {r.patient_id: (r.lines, r.versions) for r in patients.repeated_patient_ids(lines).collect()}
    assert rep == {"1": (3, 2)}
    counts = {r.field: (r.empty, r.missing) for r in patients.patient_empty_field_counts(lines).collect()}
    assert len(counts) == 9
    assert counts["name"] == (1, 0) and counts["email"] == (1, 2) and counts["weight"] == (0, 2)
