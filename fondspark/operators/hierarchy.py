"""Walking parent chains with pointer jumping.

Each object holds a pointer up its chain and the distance covered.  Every round
joins unfinished objects to the state of the object they point at, which either
finishes them or doubles the distance they jump, so a chain of length L needs
about log2(L) rounds.  Each round is checkpointed to the shared checkpoint
folder to keep the lineage short.  When a round finishes no object, the ones
left can only be on or above a cycle.

Many objects may point at the same ancestor; the join is an ordinary shuffle
join with the many-pointer side on the left, which adaptive execution splits
when one ancestor is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fondspark.functions.uris import object_uri
from fondspark.operators.common import global_rank
from fondspark.session import work_dir


def _iterate(state: DataFrame, advance) -> DataFrame:
    """Run ``advance`` until no unfinished row finishes in a round."""
    work_dir(state.sparkSession)
    state = state.checkpoint(eager=True)
    pending = state.where(~F.col("done")).count()
    while pending:
        state = advance(state).checkpoint(eager=True)
        now = state.where(~F.col("done")).count()
        if now == pending:
            break
        pending = now
    return state


def hierarchy_paths(ao: DataFrame) -> DataFrame:
    """Depth below the top, the top ancestor and a broken flag for every object."""
    nodes = ao.select("id", "parent_id")
    ids = ao.select(F.col("id").alias("_pid"))
    j = nodes.join(ids, nodes["parent_id"] == ids["_pid"], "left")
    top = F.col("parent_id").isNull()
    missing = F.col("parent_id").isNotNull() & F.col("_pid").isNull()
    init = j.select(
        "id",
        F.when(top | missing, F.col("id")).otherwise(F.col("parent_id")).alias("ptr"),
        F.when(top | missing, F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        (top | missing).alias("done"),
        missing.alias("broken"),
    )

    def advance(s: DataFrame) -> DataFrame:
        done = s.where("done")
        todo = s.where(~F.col("done"))
        t = s.select(F.col("id").alias("_t"), F.col("ptr").alias("_tp"), F.col("dist").alias("_td"),
                     F.col("done").alias("_tdone"), F.col("broken").alias("_tb"))
        k = todo.join(t, todo["ptr"] == t["_t"])
        moved = k.select(
            "id",
            F.col("_tp").alias("ptr"),
            (F.col("dist") + F.col("_td")).alias("dist"),
            F.col("_tdone").alias("done"),
            F.col("_tb").alias("broken"),
        )
        return done.unionByName(moved)

    final = _iterate(init, advance)
    cyc = ~F.col("done")
    return final.select(
        "id",
        F.when(cyc, F.lit(None)).otherwise(F.col("dist")).cast("int").alias("depth"),
        F.when(cyc, F.lit(None)).otherwise(F.col("ptr")).cast("bigint").alias("top_id"),
        (F.col("broken") | cyc).alias("broken"),
    )


def publish_flag_audit(ao: DataFrame, note: DataFrame) -> DataFrame:
    """Published objects with an unpublished ancestor or an unpublished note of their own."""
    hidden = nearest_marked(ao.select("id", "parent_id", (~F.col("publish")).alias("marked"), F.lit(None).cast("string").alias("label")))
    notes = note.where(~F.col("publish")).groupBy(F.col("archival_object_id").alias("id")).agg(F.count("*").alias("_notes"))
    found = ao.where("publish").join(hidden, "id", "left").join(notes, "id", "left")
    return found.where("marked_id is not null or _notes is not null").select(
        "id", object_uri(F.col("repo_id"), F.col("id")).alias("uri"), F.col("marked_id").alias("hidden_ancestor_id"),
        F.coalesce("_notes", F.lit(0)).cast("bigint").alias("n_hidden_notes"))


def series_ancestor(ao: DataFrame, enum: DataFrame) -> DataFrame:
    """The nearest ancestor (not the object itself) whose level is exactly 'series'."""
    series = enum.where(F.col("value") == "series").select(F.col("id").alias("_sid"))
    marked = ao.join(series, ao["level_id"] == series["_sid"], "left").select(
        "id", "parent_id", F.col("_sid").isNotNull().alias("marked"), F.col("component_id").alias("label"))
    return nearest_marked(marked).withColumnsRenamed({"marked_id": "series_id", "marked_label": "series_component_id"})


def nearest_marked(nodes: DataFrame) -> DataFrame:
    """The nearest marked ancestor of each object, not the object itself, and that ancestor's label.

    ``nodes`` has id, parent_id, marked and label.
    """
    par = nodes.select(F.col("id").alias("_p"), F.col("marked").alias("_ps"), F.col("label").alias("_pc"))
    j = nodes.join(par, nodes["parent_id"] == par["_p"], "left")
    stop = F.col("parent_id").isNull() | F.col("_p").isNull()
    found = ~stop & F.col("_ps")
    init = j.select(
        "id",
        F.when(stop | found, F.lit(None).cast("bigint")).otherwise(F.col("parent_id")).alias("ptr"),
        (stop | found).alias("done"),
        F.when(found, F.col("parent_id")).alias("marked_id"),
        F.when(found, F.col("_pc")).alias("marked_label"),
    )

    def advance(s: DataFrame) -> DataFrame:
        done = s.where("done")
        todo = s.where(~F.col("done"))
        t = s.select(F.col("id").alias("_t"), F.col("ptr").alias("_tp"), F.col("done").alias("_tdone"),
                     F.col("marked_id").alias("_ts"), F.col("marked_label").alias("_tc"))
        k = todo.join(t, todo["ptr"] == t["_t"])
        moved = k.select(
            "id",
            F.when(F.col("_tdone"), F.lit(None).cast("bigint")).otherwise(F.col("_tp")).alias("ptr"),
            F.col("_tdone").alias("done"),
            F.col("_ts").alias("marked_id"),
            F.col("_tc").alias("marked_label"),
        )
        return done.unionByName(moved)

    final = _iterate(init, advance)
    # Jumping round a cycle can come back to the object itself; the walk stops
    # at that repeat instead, and the object is never its own candidate.
    found = F.col("done") & ~F.col("marked_id").eqNullSafe(F.col("id"))
    return final.select(
        "id",
        F.when(found, F.col("marked_id")).alias("marked_id"),
        F.when(found, F.col("marked_label")).alias("marked_label"),
    )


def finding_aid_listing(ao: DataFrame) -> DataFrame:
    """Published objects of each collection in reading order: every object stands directly under its parent.

    An object's place is the list of positions from the top down to it.  Objects below an unpublished one are left out,
    and so are those whose parents form a circle.
    """
    step = F.array(F.struct(F.coalesce("position", F.lit(-(2**62))).alias("position"), "id"))
    nodes = ao.select("id", "root_record_id", "parent_id", step.alias("path"), F.coalesce("publish", F.lit(False)).alias("shown"))
    parents = nodes.select(F.col("id").alias("_p"), F.col("root_record_id").alias("_root"))
    same = (F.col("parent_id") == F.col("_p")) & (F.col("root_record_id") == F.col("_root"))
    init = nodes.join(parents, same, "left").select("id", F.col("_p").alias("ptr"), "path", "shown", F.col("_p").isNull().alias("done"))

    def advance(s: DataFrame) -> DataFrame:
        t = s.select(*[F.col(c).alias(f"_{c}") for c in s.columns])
        moved = s.where("not done").join(t, F.col("ptr") == F.col("_id")).select(
            "id", F.col("_ptr").alias("ptr"), F.concat("_path", "path").alias("path"), (F.col("shown") & F.col("_shown")).alias("shown"),
            F.col("_done").alias("done"))
        return s.where("done").unionByName(moved)

    listed = _iterate(init, advance).where("done and shown").select("id", "path")
    listed = listed.join(ao.select("id", "root_record_id", "title"), "id")
    ranked = global_rank(listed, [F.col("root_record_id"), F.col("path")], "_rank")
    first = ranked.groupBy(F.col("root_record_id").alias("_root")).agg(F.min("_rank").alias("_first"))
    return ranked.join(first, F.col("root_record_id").eqNullSafe(F.col("_root"))).select(
        "id", "root_record_id", (F.col("_rank") - F.col("_first")).alias("line"), (F.size("path") - 1).cast("bigint").alias("depth"), "title")


def effective_access(ao: DataFrame, restrictions: DataFrame) -> DataFrame:
    """Objects closed by restrictions of their own or of an ancestor, and until when.

    ``restrictions`` are those in force: note_id, archival_object_id and last_day, NULL for one without an end.  Only
    objects that own some pass them on, so chains are walked over these few.
    """
    own = restrictions.groupBy(F.col("archival_object_id").alias("_owner")).agg(
        F.collect_set(F.struct("note_id", "last_day")).alias("_own"))
    marked = ao.join(own, F.col("id") == F.col("_owner"), "left").select("id", "parent_id", F.col("_own").isNotNull().alias("marked"), "_own")
    nearest = nearest_marked(marked.select("id", "parent_id", "marked", F.lit(None).cast("string").alias("label")))
    nodes = marked.join(nearest.select("id", F.col("marked_id").alias("ptr")), "id").select("id", "ptr", F.col("_own").alias("notes"))
    nodes = nodes.checkpoint(eager=True)
    closing, known = nodes.where("notes is not null"), -1
    while (now := closing.agg(F.sum(F.size("notes"))).first()[0] or 0) != known:
        known, t = now, closing.select(*[F.col(c).alias(f"_{c}") for c in closing.columns])
        closing = closing.join(t, F.col("ptr") == F.col("_id"), "left").select(
            "id", F.col("_ptr").alias("ptr"), F.array_union("notes", F.coalesce("_notes", "notes")).alias("notes")).checkpoint(eager=True)
    passed = closing.select(F.col("id").alias("_from"), F.col("notes").alias("_all"))
    source = F.when(F.col("notes").isNotNull(), F.col("id")).otherwise(F.col("ptr"))
    found = nodes.join(passed, source == F.col("_from"))
    days = F.transform("_all", lambda n: n["last_day"])
    return found.select(
        "id", F.array_sort(F.transform("_all", lambda n: n["note_id"])).alias("note_ids"), F.col("notes").isNull().alias("inherited"),
        F.when(F.forall(days, lambda day: day.isNotNull()), F.array_max(days)).alias("closed_until"))
