"""Jobs write each large stage once, and none that nothing else reads."""

from __future__ import annotations

import os
import re

import pytest

from paymatch.plans import audit_jobs, incremental_jobs, reconcile_jobs, withdraw_jobs
from paymatch.session import shared_dir


def stages_written(spark, job, folder: str) -> set[str]:
    """Names of the stages that a job wrote to the shared folder."""
    shared = re.sub("^file:/*", "/", shared_dir(spark))
    before = set(os.listdir(shared))
    job(spark, folder).count()
    return {name.rsplit("-", 1)[0] for name in set(os.listdir(shared)) - before}


@pytest.mark.parametrize(
    ("job", "unneeded"),
    [
        (incremental_jobs.outcome_table_merge, {"outcomes"}),
        (incremental_jobs.restart_reconciliation, {"outcomes"}),
        (audit_jobs.restate_year_end, {"outcomes"}),
        (audit_jobs.suggest_exception_matches, {"ledger_rows"}),
        (withdraw_jobs.withdraw_statement_files, {"outcomes", "ledger_rows", "clean_ledger", "statement_rows"}),
        (reconcile_jobs.reconcile_with_composite_key, {"second_pass_outcomes"}),
    ],
)
def test_no_stage_is_written_in_vain(spark, sf_small, job, unneeded):
    written = stages_written(spark, job, sf_small)
    assert "claims" in written and not written & unneeded
