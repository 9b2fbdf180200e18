import pytest

from crmpages.plans import reports
from crmpages.sources import CrmSources
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("fn,sql", [
    (reports.contact_activity_report, reports.CONTACT_ACTIVITY_REPORT_SQL),
    (reports.opportunity_activity_report, reports.OPPORTUNITY_ACTIVITY_REPORT_SQL),
], ids=["contact", "opportunity"])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_report_matches_sql(spark, folder, fn, sql, request):
    base = request.getfixturevalue(folder)
    assert_same_rows(fn(CrmSources(spark, base)), duck(base), sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_violations_match_sql(spark, folder, request):
    base = request.getfixturevalue(folder)
    assert_same_rows(reports.report_column_violations(CrmSources(spark, base)), duck(base),
                     reports.REPORT_COLUMN_VIOLATIONS_SQL)
