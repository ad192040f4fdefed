"""Assessing deliveries: the first reason a file cannot load, so it fails alone.

Reasons, in the order they are tested: ``empty``, ``malformed``,
``missing_field``, ``bad_value``, ``conflict``.  A file without a reason loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators import f24, results, squads
from touchline.session import checkpointed
from touchline.sources import feeds

REASONS = ("empty", "malformed", "missing_field", "bad_value", "conflict")


def _reason(missing, bad, conflict) -> F.Column:
    return (
        F.when(F.col("length") == 0, F.lit("empty"))
        .when(~F.col("well_formed"), F.lit("malformed"))
        .when(missing, F.lit("missing_field"))
        .when(bad, F.lit("bad_value"))
        .when(conflict, F.lit("conflict"))
    )


def _assessed(parsed: DataFrame, problems: DataFrame, missing, bad, conflict) -> DataFrame:
    j = parsed.select("file_id", "path", "file_name", "feed", "modification_time", "length", "well_formed").join(
        problems, "file_id", "left"
    )
    return j.select(
        "file_id", "path", "file_name", "feed", "modification_time", "length",
        _reason(F.coalesce(missing, F.lit(False)), F.coalesce(bad, F.lit(False)), F.coalesce(conflict, F.lit(False))).alias(
            "reason"
        ),
    )


def assess_feed(files: DataFrame, feed: str, code: DataFrame | None = None, skip_repeats: bool = False) -> DataFrame:
    """Per delivery of one feed: file context and ``reason`` (null when it loads).

    With ``code`` given, an F24 type matched by two code rows is a conflict too.
    """
    parsed = checkpointed(
        feeds.all_parsed_feed(files, feed, skip_repeats=skip_repeats).select(
            "file_id", "path", "file_name", "feed", "modification_time", "length", "well_formed", "doc"
        )
    )
    return assess_parsed(parsed, feed, code)


def assess_parsed(parsed: DataFrame, feed: str, code: DataFrame | None = None) -> DataFrame:
    """As :func:`assess_feed`, for deliveries already parsed with the feed's schema."""
    good = parsed.where(F.col("well_formed"))
    if feed == feeds.F24:
        problems = f24.file_problems(f24.events(good), code)
        return _assessed(parsed, problems, F.lit(False), F.col("bad_value"), F.col("conflict"))
    if feed == feeds.SQUADS:
        problems = squads.file_problems(good)
        return _assessed(parsed, problems, F.col("missing_field"), F.lit(False), F.lit(False))
    problems = results.file_problems(good)
    return _assessed(parsed, problems, F.col("missing_field"), F.col("bad_value"), F.lit(False))


def assess_all(files: DataFrame, code: DataFrame | None = None, skip_repeats: bool = False) -> DataFrame:
    """Per routed delivery of every feed: file context and ``reason``."""
    out = None
    for feed in (feeds.SQUADS, feeds.RESULTS, feeds.F24):
        j = assess_feed(files, feed, code, skip_repeats)
        out = j if out is None else out.unionByName(j)
    return out
