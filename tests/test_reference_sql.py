"""Library queries against their reference SQL on the odd tables (nulls, repeats) and the smallest scale."""

from __future__ import annotations

import pytest
from hitlens.plans import (
    marketing,
    users,
    visits,
)
from tests.compare import differences, duck


def test_email_campaign_rows(spark, odd):
    from hitlens.sources.tables import read_table

    got = marketing.email_campaigns(
        read_table(spark, odd, "campaigns"), read_table(spark, odd, "campaign_summaries"), with_load_time=False
    )
    assert differences(got, duck(odd, marketing.EMAIL_CAMPAIGN_ROWS_SQL)) == ""
