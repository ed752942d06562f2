"""Partner list and routing of delivered files to partners by file name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "UNKNOWN"
LEDGER = "LEDGER"

# The partner list is a fixed reference table (one row per payment partner);
# anything larger means the wrong table was passed.
MAX_PARTNERS = 1000


@dataclass(frozen=True)
class Partner:
    source: str
    priority: int
    route_order: int
    file_token: str | None
    statement_table: str | None


@dataclass(frozen=True)
class PartnerList:
    """Partners in reconciliation priority order, with their file-name tokens."""

    partners: tuple[Partner, ...]

    @classmethod
    def from_table(cls, partners: DataFrame) -> PartnerList:
        rows = partners.limit(MAX_PARTNERS + 1).collect()
        if len(rows) > MAX_PARTNERS:
            raise ValueError(f"partner list has more than {MAX_PARTNERS} rows")
        return cls(
            tuple(
                sorted(
                    (
                        Partner(
                            r["source"],
                            int(r["priority"]),
                            int(r["route_order"]),
                            r["file_token"],
                            r["statement_table"],
                        )
                        for r in rows
                    ),
                    key=lambda p: p.priority,
                )
            )
        )

    def by_route_order(self) -> list[Partner]:
        return sorted((p for p in self.partners if p.file_token), key=lambda p: p.route_order)

    def priority_of(self, source: Column) -> Column:
        """Priority of a source label; null for labels not in the list."""
        expr = F.lit(None).cast("int")
        for p in reversed(self.partners):
            expr = F.when(source == F.lit(p.source), F.lit(p.priority)).otherwise(expr)
        return expr

    def route(self, file_name: Column) -> Column:
        """Partner of a file: the first token, in route order, found in the lower-cased
        name without a letter directly before or after it; else UNKNOWN."""
        name = F.lower(file_name)
        expr = F.lit(UNKNOWN)
        for p in reversed(self.by_route_order()):
            pattern = rf"(?<![a-z]){_regex_escape(p.file_token.lower())}(?![a-z])"
            expr = F.when(name.rlike(pattern), F.lit(p.source.upper())).otherwise(expr)
        return expr


def _regex_escape(text: str) -> str:
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in text)
