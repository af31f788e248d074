"""PII masking policies and the roles exempt from them."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Warehouse roles referenced by the jobs. Privileged roles can read unmasked PII.
ANALYST_ROLE = "FRAUD_ANALYST"
AUDITOR_ROLE = "DATA_AUDITOR"
PRIVILEGED_ROLES = ("DATA_AUDITOR", "ACCOUNTADMIN")


@dataclass(frozen=True)
class MaskingPolicy:
    """A masking rule, defined as a SQL template over ``{value}`` so that the DataFrame and SQL APIs can share it."""

    function_name: str
    template: str

    def sql(self, column: str) -> str:
        return self.template.format(value=f"`{column}`")

    def apply(self, column: str) -> Column:
        return F.expr(self.sql(column))


# The masking policy applied to each PII column for unprivileged roles.
POLICIES = {
    "name": MaskingPolicy(
        "mask_name", "left({value}, 1) || '****' || right({value}, 1)"
    ),
    "credit_card": MaskingPolicy(
        "mask_credit_card", "'****-****-****-' || right({value}, 4)"
    ),
    "ip_address": MaskingPolicy(
        "mask_ip", "substring_index({value}, '.', 1) || '.***.***.***'"
    ),
}
INVALID_CARD = "INVALID"


def strict_card_mask(column: str) -> Column:
    """Mask a card number for export, returning ``INVALID_CARD`` if it is null or shorter than four characters."""
    return F.when(
        F.length(column) >= 4, POLICIES["credit_card"].apply(column)
    ).otherwise(INVALID_CARD)
