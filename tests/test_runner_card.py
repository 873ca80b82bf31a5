"""Labels on runner cards."""

import datetime as dt

from finishline import config, jobs
from finishline.operators.bests import clean_personal_bests


def test_predictions_name_their_source_distance(spark, data_dir):
    cards = jobs.runner_profile(spark, f"{data_dir}/sf0.001").collect()
    sources = {r["event_name"] for r in cards if r["source"] == "predicted"}
    assert sources and sources <= {f"ennustus ({label})" for label in config.CANONICAL_LABELS.values()}
