"""Audiences: boolean combinations of tag values, evaluated on the tag bitmaps.

``terms`` has (audience_id, clause_no, tag_value, exclude_ind). A customer meets a
clause by carrying all of its values but the excluded ones (``exclude_ind`` 1), and
none of these; an audience is everyone in the index who meets one of its clauses.

A clause that only excludes is met by nearly everyone, so its complement is used: the
members of such an *open* audience are all customers but those whom every clause of
this kind excludes and no other clause lets in. Words without any of an audience's
values are therefore never looked at for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwright.operators.sinks import bitmap_cardinality, bitmap_members


def _clauses(terms: DataFrame) -> DataFrame:
    """Every clause with the number of values it wants."""
    wanted = F.when(F.coalesce(F.col("exclude_ind"), F.lit(0)) != 1, F.struct("tag_value"))
    return terms.groupBy("audience_id", "clause_no").agg(F.count_distinct(wanted).alias("n_wanted"))


def _audiences(terms: DataFrame) -> DataFrame:
    """Every audience with the number of its clauses that only exclude; it is open if there is one."""
    return _clauses(terms).groupBy("audience_id").agg(F.count_if(F.col("n_wanted") == 0).alias("n_open"))


def _index(bitmaps: DataFrame, prefix: str) -> DataFrame:
    return bitmaps.where(F.startswith(F.col("key"), F.lit(prefix)))


def _everyone(index: DataFrame) -> DataFrame:
    return index.groupBy("word_idx").agg(F.bit_or("word").alias("word"))


def audience_words(bitmaps: DataFrame, terms: DataFrame, prefix: str) -> DataFrame:
    """Bitmaps of the audiences: (audience_id, is_open, word_idx, word).

    ``word`` holds the members, or for an open audience the customers who are not members.
    """
    excluded = F.col("excluded")
    keyed = terms.select(
        "audience_id", "clause_no", F.concat(F.lit(prefix), "tag_value").alias("key"),
        F.coalesce(F.col("exclude_ind") == 1, F.lit(False)).alias("excluded"),
    ).distinct()
    in_clause = (
        keyed.join(_index(bitmaps, prefix), "key")
        .groupBy("audience_id", "clause_no", "word_idx")
        .agg(
            F.count_if(~excluded).alias("n_found"),
            F.bit_and(F.when(~excluded, F.col("word"))).alias("wanted"),
            F.coalesce(F.bit_or(F.when(excluded, F.col("word"))), F.lit(0)).alias("unwanted"),
        )
        .join(_clauses(terms), ["audience_id", "clause_no"])
    )
    only_excludes = F.col("n_wanted") == 0
    met = F.when(~only_excludes & (F.col("n_found") == F.col("n_wanted")),
                 F.col("wanted").bitwiseAND(F.bitwise_not("unwanted")))
    words = in_clause.groupBy("audience_id", "word_idx").agg(
        F.coalesce(F.bit_or(met), F.lit(0)).alias("met"),
        F.bit_and(F.when(only_excludes, F.col("unwanted"))).alias("barred"),
        F.count_if(only_excludes).alias("n_barring"),
    )
    left_out = F.when(F.col("n_barring") == F.col("n_open"), F.col("barred").bitwiseAND(F.bitwise_not("met")))
    is_open = F.col("n_open") > 0
    word = F.when(is_open, F.coalesce(left_out, F.lit(0))).otherwise(F.col("met"))
    return words.join(_audiences(terms), "audience_id").select(
        "audience_id", is_open.alias("is_open"), "word_idx", word.alias("word")
    ).where("word != 0")


def audience_sizes(bitmaps: DataFrame, terms: DataFrame, prefix: str) -> DataFrame:
    """Customers of every audience, 0 if it is empty."""
    words = audience_words(bitmaps, terms, prefix)
    counted = words.groupBy("audience_id").agg(F.sum(F.bit_count("word")).alias("n"))
    everyone = _everyone(_index(bitmaps, prefix)).select(F.coalesce(F.sum(F.bit_count("word")), F.lit(0))).scalar()
    n = F.coalesce("n", F.lit(0))
    return _audiences(terms).join(counted, "audience_id", "left").select(
        "audience_id", F.when(F.col("n_open") > 0, everyone - n).otherwise(n).cast("bigint").alias("customers")
    )


def audience_changes(before: DataFrame, after: DataFrame, terms: DataFrame, prefix: str) -> DataFrame:
    """Customers who joined or left an audience between two states of the index.

    One row per (audience_id, entity_id) whose membership differs; ``change`` is
    ``joined`` or ``left``. Whole words are compared, so only changed members are
    ever turned into rows.
    """
    nothing = F.lit(0).cast("bigint")

    def two_states(old: DataFrame, new: DataFrame, *keys: str) -> DataFrame:
        both = old.select(*keys, F.col("word").alias("old"), nothing.alias("new")).unionByName(
            new.select(*keys, nothing.alias("old"), F.col("word").alias("new"))
        )
        return both.groupBy(*keys).agg(F.bit_or("old").alias("old"), F.bit_or("new").alias("new"))

    everyone = two_states(_everyone(_index(before, prefix)), _everyone(_index(after, prefix)), "word_idx")
    words = [audience_words(index, terms, prefix) for index in (before, after)]
    # Customers who are new in the index, or gone from it, change every open audience.
    moved = everyone.where("old != new").select("word_idx", nothing.alias("word"))
    open_audiences = _audiences(terms).where("n_open > 0").select("audience_id", F.lit(True).alias("is_open"))
    words[0] = words[0].unionByName(open_audiences.crossJoin(moved))
    states = two_states(*words, "audience_id", "is_open", "word_idx").join(
        everyone.select("word_idx", F.col("old").alias("all_old"), F.col("new").alias("all_new")), "word_idx"
    )
    old, new = (
        F.when(F.col("is_open"), F.col(f"all_{side}").bitwiseAND(F.bitwise_not(side))).otherwise(F.col(side))
        for side in ("old", "new")
    )
    changes = states.select("audience_id", "word_idx", old.alias("old"), new.alias("new")).select(
        "audience_id", "word_idx",
        F.inline(F.array(
            F.struct(F.lit("joined").alias("change"), F.col("new").bitwiseAND(F.bitwise_not("old")).alias("word")),
            F.struct(F.lit("left").alias("change"), F.col("old").bitwiseAND(F.bitwise_not("new")).alias("word")),
        )),
    )
    members = bitmap_members(
        changes.where("word != 0").select(F.struct("audience_id", "change").alias("key"), "word_idx", "word")
    )
    return members.select("key.audience_id", "entity_id", "key.change")


def audience_profile(bitmaps: DataFrame, terms: DataFrame, tag_values: DataFrame, prefix: str) -> DataFrame:
    """Which of ``tag_values`` an audience carries more or less often than all customers.

    One row per audience and tag value that one of its members carries: customers,
    share (of the audience), base_share (of everyone) and target_index, which is 100
    where both shares are equal.
    """
    keys = tag_values.select(F.concat(F.lit(prefix), "tag_value").alias("key")).distinct()
    index = _index(bitmaps, prefix)
    reported = index.join(keys, "key", "left_semi")
    totals = bitmap_cardinality(reported).withColumnRenamed("members", "total")
    # An open audience has all carriers of a value but those it leaves out.
    overlap = (
        audience_words(bitmaps, terms, prefix)
        .join(reported.withColumnRenamed("word", "carriers"), "word_idx")
        .groupBy("audience_id", "key")
        .agg(F.sum(F.bit_count(F.col("word").bitwiseAND(F.col("carriers"))) * F.when(F.col("is_open"), -1).otherwise(1)).alias("n"))
    )
    open_audiences = _audiences(terms).where("n_open > 0").select("audience_id")
    counts = (
        overlap.unionByName(open_audiences.crossJoin(totals.select("key", F.col("total").alias("n"))))
        .groupBy("audience_id", "key").agg(F.sum("n").alias("customers")).where("customers > 0")
    )
    sizes = audience_sizes(bitmaps, terms, prefix).withColumnRenamed("customers", "size")
    everyone = _everyone(index).select(F.sum(F.bit_count("word"))).scalar()
    share, base = F.col("customers") / F.col("size"), F.col("total") / everyone
    return counts.join(totals, "key").join(sizes, "audience_id").select(
        "audience_id", F.substring("key", len(prefix) + 1, 2**31 - 1).alias("tag_value"), "customers",
        share.alias("share"), base.alias("base_share"), (share / base * 100).alias("target_index"),
    )
