"""Jobs that mask and encrypt PII, and validate the masking."""

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.masks import (
    ANALYST_ROLE,
    AUDITOR_ROLE,
    POLICIES,
    PRIVILEGED_ROLES,
    strict_card_mask,
)
from tillwatch.operators import privacy
from tillwatch.operators.silver import TRANSACTION_COLUMNS
from tillwatch.plans.common import read_silver, read_transactions
from tillwatch.primitives.joins import union_by_name
from tillwatch.sources.inputs import read_input, repartition_single_file
from tillwatch.sources.scratch import materialize, output_folder
from tillwatch.sources.tables import replace_table

SAMPLE_ROWS = 10


def silver_masked_analyst(
    spark: SparkSession,
    data_dir: str,
    *,
    role: str = ANALYST_ROLE,
    privileged_roles: Sequence[str] = PRIVILEGED_ROLES
) -> DataFrame:
    """Return Silver masked for ``role`` (analyst by default), and register it as the SQL view ``silver_masked``."""
    silver = read_silver(spark, data_dir, live=True)
    return privacy.register_masked_view(
        silver.select("row_id", *TRANSACTION_COLUMNS), role, privileged_roles
    )


def silver_masked_auditor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver for the auditor role, with PII unmasked. No SQL view is registered."""
    return privacy.mask_for_role(
        read_silver(spark, data_dir).select("row_id", *TRANSACTION_COLUMNS),
        AUDITOR_ROLE,
    )


def silver_mask_card_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask card numbers for export, rejecting values that are too short to mask safely."""
    masked_card = strict_card_mask("credit_card").alias("masked_card")
    return read_transactions(spark, data_dir).select(
        "row_id", "transaction_id", masked_card
    )


def masking_role_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spot-check the masks by reading the same ten Silver rows as an analyst and as an auditor."""
    first_rows = (
        read_silver(spark, data_dir)
        .orderBy(F.asc_nulls_last("transaction_id"), "row_id")
        .limit(SAMPLE_ROWS)
    )
    sample = materialize(first_rows.select("row_id", *POLICIES, "location"))
    views = {
        role: privacy.mask_for_role(sample, role)
        for role in (AUDITOR_ROLE, ANALYST_ROLE)
    }
    return union_by_name(
        *(
            view.select(F.lit(role).alias("role_name"), "*")
            for role, view in views.items()
        )
    )


def masking_role_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Silver values that remain fully readable after masking, per role and PII column."""
    return privacy.count_exposure_by_role(
        read_silver(spark, data_dir), read_input(spark, data_dir, "role_members")
    )


def card_encrypt_at_rest(
    spark: SparkSession,
    data_dir: str,
    *,
    key: bytes | None = None,
    folder: str | None = None
) -> DataFrame:
    """Write the transactions with card numbers encrypted using ``key``, then read them back and decrypt them.

    Without a key this is a test run with an ephemeral key, which may write only to scratch space.
    """
    if key is None:
        if folder:
            raise ValueError("a key is needed to store cards in a folder of your own")
        key = secrets.token_bytes(32)
    transactions = repartition_single_file(
        read_transactions(spark, data_dir), data_dir, "card_transactions"
    )
    encrypted = replace_table(
        privacy.encrypt_cards(transactions, key), output_folder(spark, folder)
    )
    return privacy.decrypt_cards(encrypted, key).select(
        "row_id", "card_cipher", "card_last4", "card_restored"
    )
