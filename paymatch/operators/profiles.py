"""Per-partner statement layouts as data.

A profile names, for one statement table layout, which raw column supplies each
canonical field. Named partner columns replace the automatic header mapping as
whole columns (a null override stays null). Cleaning code reads these profiles
instead of branching per partner.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymatch.functions.normalize import SUCCESS
from paymatch.sources.tables import ROW_HASH


@dataclass(frozen=True)
class StatementProfile:
    table: str
    reference: str | None  # raw column holding the payment reference (None: recovered later)
    date: str
    amount: str
    status: str | None  # raw status column; None when the layout has none
    forced_status: str | None = None  # status every row takes regardless of the file
    merchant: str | None = None  # column the header rules map to merchant_ref
    merchant_fallback: str | None = None  # column used when merchant_ref is missing
    mobile: str | None = None
    details: str | None = None  # free text holding the reference after a colon
    receipt: str | None = None  # partner receipt that deduplicates instead of the reference
    gateway: str | None = None  # ledger gateway code used to recover a missing reference

    def staged(self, raw: DataFrame) -> DataFrame:
        """Project a raw statement table onto the shared staging layout (all text)."""

        def col(name: str | None) -> Column:
            return F.col(name) if name else F.lit(None).cast("string")

        fallback = col(self.merchant_fallback) if self.merchant_fallback else col(self.reference)
        merchant = col(self.merchant)
        # A layout with no merchant column is null in every row, so the fallback applies
        # to the whole file; with a merchant column its own values are used.
        merchant_ref = merchant if self.merchant else fallback
        status = F.lit(self.forced_status) if self.forced_status else col(self.status)
        return raw.select(
            F.lit(self.table).alias("table_name"),
            F.col("file_name"),
            F.col("row_no").cast("bigint").alias("row_no"),
            F.col("loaded_at"),
            col(self.reference).alias("ref_raw"),
            col(self.date).alias("date_raw"),
            col(self.amount).alias("amount_raw"),
            status.alias("status_raw"),
            F.lit(self.forced_status is not None).alias("status_forced"),
            merchant_ref.alias("merchant_ref"),
            col(self.mobile).alias("payer_mobile"),
            col(self.details).alias("details"),
            col(self.receipt).alias("receipt_raw"),
            col(self.gateway).alias("gateway_raw"),
            *(c for c in raw.columns if c == ROW_HASH),
        )


# Statement layouts of the six partner tables. WESTOM and EP share one layout.
PROFILES: dict[str, StatementProfile] = {
    p.table: p
    for p in (
        StatementProfile(
            "mtn_statement", reference="external_id", date="date", amount="amount",
            status="status", mobile="msisdn",
        ),
        StatementProfile(
            "dd_statement", reference="external_id", date="date_1", amount="amount_2",
            status="status",
        ),
        StatementProfile(
            "ppt_statement", reference="merchant_ref_code", date="trans_date",
            amount="invoice_amount", status=None, forced_status=SUCCESS,
            merchant="merchant_ref_code", gateway="interpay_ref_no",
        ),
        StatementProfile(
            "card_statement", reference="merchant_reference_code", date="transaction_date",
            amount="amount", status="status",
        ),
        StatementProfile(
            "telecel_statement", reference=None, date="completion_time", amount="paid_in",
            status="transaction_status", details="details", receipt="receipt_no",
        ),
        StatementProfile(
            "ahan_statement", reference="rrn", date="date", amount="amount", status=None,
            merchant_fallback="trans_id", mobile="phone_number",
        ),
    )
}

# Raw date, amount and status columns of each raw table, used by profiling jobs.
LEDGER_DATE = "transaction_date"
LEDGER_AMOUNTS = ("transacted_amount", "posted_to_provider_amount")
RAW_DATE_COLUMNS = {"ledger_export": LEDGER_DATE} | {t: p.date for t, p in PROFILES.items()}
RAW_AMOUNT_COLUMNS = {
    "ledger_export": LEDGER_AMOUNTS,
    "mtn_statement": ("amount",),
    "dd_statement": ("amount_1", "amount_2"),
    "ppt_statement": ("invoice_amount", "net_amount"),
    "card_statement": ("amount",),
    "telecel_statement": ("paid_in",),
    "ahan_statement": ("amount",),
}
RAW_STATUS_COLUMNS = {
    "ledger_export": "status",
    "mtn_statement": "status",
    "dd_statement": "status",
    "card_statement": "status",
    "telecel_statement": "transaction_status",
}
