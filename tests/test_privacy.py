"""Tests for role-based masking and encryption at rest. All names, cards, addresses and keys are synthetic."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tests.support import query_rows, make_input_df, write_inputs
from tillwatch.operators.privacy import mask_for_role, decrypt_cards, encrypt_cards
from tillwatch.plans import privacy
from tillwatch.sources.tables import read_snapshot

UNMASKED = {
    "name": "Test Person",
    "credit_card": "9900-0000-0000-3456",
    "ip_address": "192.0.2.17",
}
MASKED = {
    "name": "T****n",
    "credit_card": "****-****-****-3456",
    "ip_address": "192.***.***.***",
}
KEY = bytes(range(65, 97))


@pytest.mark.parametrize(
    ("role", "expected"),
    [
        ("DATA_AUDITOR", UNMASKED),
        ("ACCOUNTADMIN", UNMASKED),
        ("FRAUD_ANALYST", MASKED),
        ("FRAUD_ADMIN", MASKED),
        ("data_auditor", MASKED),
        ("", MASKED),
    ],
)
def test_only_privileged_roles_see_unmasked_pii(spark, role, expected):
    assert (
        mask_for_role(make_input_df(spark, "card_transactions", [UNMASKED]), role)
        .select(*UNMASKED)
        .first()
        .asDict()
        == expected
    )


def test_registers_masked_view_and_sql_masking_functions(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, card_transactions=[UNMASKED | {"amount": Decimal(5)}]
    )
    privacy.silver_masked_analyst(spark, data_dir)
    assert (
        spark.sql("SELECT name, credit_card, ip_address FROM silver_masked")
        .first()
        .asDict()
        == MASKED
    )
    masked_row = spark.sql(
        "SELECT mask_name('A'), mask_credit_card('12'), mask_ip('::1'), mask_name(NULL)"
    ).first()
    assert tuple(masked_row) == ("A****A", "****-****-****-12", "::1.***.***.***", None)

    privacy.silver_masked_analyst(
        spark, data_dir, role="FRAUD_ADMIN", privileged_roles=["FRAUD_ADMIN"]
    )
    assert spark.table("silver_masked").select(*UNMASKED).first().asDict() == UNMASKED


def test_strict_mask_marks_null_and_short_cards_invalid(spark, tmp_path):
    cards = [None, "", "123", "1234", UNMASKED["credit_card"]]
    rows = [
        {"row_id": row_id, "credit_card": card} for row_id, card in enumerate(cards)
    ]
    masked_df = privacy.silver_mask_card_strict(
        spark, write_inputs(tmp_path, card_transactions=rows)
    ).orderBy("row_id")
    expected = [
        "INVALID",
        "INVALID",
        "INVALID",
        "****-****-****-1234",
        MASKED["credit_card"],
    ]
    assert [row.masked_card for row in masked_df.collect()] == expected


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_card_encryption_round_trips(spark, data_dirs, tmp_path, data):
    cards = {
        row["row_id"]: row["credit_card"]
        for row in query_rows(data_dirs[data], "FROM card_transactions")
    }
    rows = privacy.card_encrypt_at_rest(
        spark, data_dirs[data], key=KEY, folder=tmp_path
    ).collect()

    assert {row.row_id: row.card_restored for row in rows} == cards
    assert all(
        row.card_last4 == (row.card_restored and row.card_restored[-4:]) for row in rows
    )
    ciphertexts = [row.card_cipher for row in rows if row.card_cipher is not None]
    assert len(set(ciphertexts)) == sum(card is not None for card in cards.values())
    assert "credit_card" not in read_snapshot(spark, tmp_path).columns
    assert not any(
        KEY in path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    )


def test_key_is_absent_from_query_plan_and_wrong_key_fails_decryption(spark):
    encrypted_df = encrypt_cards(
        make_input_df(spark, "card_transactions", [UNMASKED]).repartition(1), KEY
    )
    assert KEY.hex() not in encrypted_df._jdf.queryExecution().toString().lower()
    with pytest.raises(PySparkException, match="AES"):
        decrypt_cards(encrypted_df, bytes(32)).collect()


def test_persisting_encrypted_cards_requires_explicit_key(spark, data_dirs, tmp_path):
    with pytest.raises(ValueError, match="key is needed"):
        privacy.card_encrypt_at_rest(spark, data_dirs["awkward"], folder=tmp_path)
