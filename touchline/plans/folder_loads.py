"""Loading a folder of delivered XML files into the model, and what each delivered id became."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import f24, merge, results, squads
from touchline.plans import loads
from touchline.session import new_run_dir
from touchline.sources import feeds
from touchline.streaming import ingest

#: Each kind of id: its model table, source uid and surrogate key.
KINDS = {
    "player": ("player_state", "src_player_uid", "player_id"),
    "match": ("fixture_state", "src_match_uid", "match_id"),
    "event": ("event_state", "src_event_uid", "event_id"),
}


def load_folder(files: DataFrame, model: str, out_dir: str | None = None) -> ingest.DeliveryIngest:
    """Loads the deliveries that earlier runs into ``out_dir`` left, starting from the model at ``model``.

    ``files`` are landing rows, as :func:`touchline.sources.xml_folder.xml_files` gives them.
    The files stay where they are.  A delivery that cannot load is audited as failed and
    changes nothing else; a run whose new rows would break a key publishes nothing.
    """
    spark = files.sparkSession
    sink = ingest.DeliveryIngest(spark, model, out_dir or new_run_dir(spark, "folder-loads"))
    sink.load_once(files)
    return sink


def delivered_ids(files: DataFrame, sink: ingest.DeliveryIngest) -> DataFrame:
    """``kind, src_uid, file_id, model_id`` of every player, match and event in the loaded files.

    ``file_id`` is the last loaded file that holds the id, ``model_id`` its key in the published model.
    """
    done = ingest.delivery_outcomes(files.sparkSession, sink.out_dir).where("status = 'success'").select("file_id")
    loaded = files.join(done, "file_id", "left_semi")
    parsed = lambda feed: feeds.parsed_feed(loaded, feed, skip_repeats=False)
    uids = {
        "player": squads.listed_players(parsed(feeds.SQUADS)).select(F.col("player._uID").alias("src_uid"), *loads.ARRIVAL),
        "match": results.match_data(parsed(feeds.RESULTS)).where("size(md.MatchInfo) > 0").select(
            F.col("md._uID").alias("src_uid"), *loads.ARRIVAL
        ),
        "event": f24.events(parsed(feeds.F24)).select(F.col("e_uid").alias("src_uid"), *loads.ARRIVAL),
    }
    state, found = sink.model_state(), None
    for kind, (table, uid, key) in KINDS.items():
        last = uids[kind].where("src_uid is not null").groupBy("src_uid").agg(F.max_by("file_id", F.struct(*loads.ARRIVAL)).alias("file_id"))
        known = state[table].groupBy(F.col(uid).alias("src_uid")).agg(F.min(key).alias("model_id"))
        rows = last.join(merge.shuffled(known), "src_uid", "left").select(F.lit(kind).alias("kind"), "src_uid", "file_id", "model_id")
        found = rows if found is None else found.unionByName(rows)
    return found
