"""PII protection: role-based masking, masking audits and encryption at rest."""

from collections.abc import Collection, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.masks import POLICIES, PRIVILEGED_ROLES, MaskingPolicy

MASKED_VIEW = "silver_masked"


def mask_for_role(
    df: DataFrame,
    role: str,
    privileged_roles: Collection[str] = PRIVILEGED_ROLES,
    policies: Mapping[str, MaskingPolicy] = POLICIES,
) -> DataFrame:
    """Apply each masking policy to its column, unless ``role`` exactly matches a privileged role."""
    if role in set(privileged_roles):
        return df
    return df.withColumns(
        {column: policy.apply(column) for column, policy in policies.items()}
    )


def register_masked_view(
    df: DataFrame, role: str, privileged_roles: Collection[str] = PRIVILEGED_ROLES
) -> DataFrame:
    """Register a temporary view masked for ``role``, and register the masks as temporary SQL functions."""
    for policy in POLICIES.values():
        df.sparkSession.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {policy.function_name}(clear STRING) "
            f"RETURNS STRING RETURN {policy.sql('clear')}"
        )
    view = mask_for_role(df, role, privileged_roles)
    view.createOrReplaceTempView(MASKED_VIEW)
    return view


def count_exposure_by_role(
    df: DataFrame,
    grants: DataFrame,
    privileged_roles: Collection[str] = PRIVILEGED_ROLES,
) -> DataFrame:
    """Count non-empty values, and those that remain fully readable, for each role and PII column.

    Masking depends only on whether a role is privileged, so one scan counts both cases for all roles.
    """
    exposure_aggs = []
    for column, policy in POLICIES.items():
        is_non_empty = F.col(column) != ""
        for is_privileged, visible_value in (
            (True, F.col(column)),
            (False, policy.apply(column)),
        ):
            exposure_aggs.append(
                F.struct(
                    F.lit(column).alias("column_name"),
                    F.lit(is_privileged).alias("is_privileged"),
                    F.count_if(is_non_empty).alias("checked_values"),
                    F.count_if(
                        is_non_empty & visible_value.contains(F.col(column))
                    ).alias("exposed_values"),
                )
            )
    exposure = df.agg(F.array(*exposure_aggs).alias("cases")).select(F.inline("cases"))
    roles = grants.select(
        "role_name", F.col("role_name").isin(*privileged_roles).alias("is_privileged")
    ).distinct()
    return roles.join(exposure, "is_privileged").select("role_name", *exposure.columns)


def encrypt_cards(df: DataFrame, key: bytes) -> DataFrame:
    """Replace ``credit_card`` with ``card_cipher`` (Base64 AES-GCM, fresh nonce per row) and ``card_last4``."""
    ciphertext = F.aes_encrypt(
        F.col("credit_card").cast("binary"),
        _key_as_subquery(df.sparkSession, key),
        F.lit("GCM"),
    )
    return df.withColumns(
        {
            "card_cipher": F.replace(F.base64(ciphertext), F.lit("\r\n")),
            "card_last4": F.right("credit_card", F.lit(4)),
        }
    ).drop("credit_card")


def decrypt_cards(df: DataFrame, key: bytes) -> DataFrame:
    """Decrypt ``card_cipher`` into ``card_restored``. A wrong key or tampered ciphertext fails the job."""
    plaintext = F.aes_decrypt(
        F.unbase64("card_cipher"), _key_as_subquery(df.sparkSession, key), F.lit("GCM")
    )
    return df.withColumn("card_restored", plaintext.cast("string"))


def _key_as_subquery(spark: SparkSession, key: bytes) -> Column:
    """Wrap the key in a scalar subquery, because a literal would leak into query plans and event logs."""
    if len(key) not in (16, 24, 32):
        raise ValueError("an AES key has 16, 24 or 32 bytes")
    return spark.createDataFrame(pa.table({"key": [key]})).scalar()
