from tests.helpers import rows
from trisketch.plans.defaults import SKETCH
from trisketch.sources.tables import create_summary_table
from trisketch.streaming.hourly import HourlySecondMoment


def test_late_row_does_not_trigger_scan_of_intervening_hours(spark, tmp_path):
    job = HourlySecondMoment(spark, str(tmp_path), SKETCH)
    job.apply(
        spark.range(-5, 95).selectExpr(
            "id item", "timestamp_seconds(id * 3600) sent_at"
        ),
        0,
    )

    def get_scanned_hours(requested):
        hours_df = create_summary_table(
            spark, [(3600 * hour,) for hour in requested], "hour bigint"
        )
        return [
            hour // 3600
            for (hour,) in rows(job.cells_around(hours_df).select("hour").distinct())
        ]

    for requested in ([], [7], [-3, *range(60, 95)]):
        assert get_scanned_hours(requested) == requested
    sparse_hours = range(0, 90, 3)
    assert set(sparse_hours) <= set(get_scanned_hours(sparse_hours)) <= set(range(88))
