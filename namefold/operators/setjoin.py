"""Exact similarity joins that never enumerate all pairs of a group.

* :func:`jaccard_pairs` / :func:`jaccard_join` - set similarity with prefix
  filtering: words are ordered rarest first within each block, and two sets
  reaching the threshold must share a word inside both prefixes. Hot words
  sort last, so they rarely enter a prefix; each candidate pair is emitted
  once, at the first word its prefixes share, then verified exactly.
* :func:`cosine_pairs` - the weighted version of the same filter for
  idf-weighted vectors: a word is in the prefix while the norm of the rest
  of the vector can still reach the threshold.
* :func:`edit_distance_pairs` - relative Levenshtein distance with a
  segment filter: the longer word is cut into k+1 segments, and a word
  within k edits must contain one of them unchanged near its place.
* :func:`one_edit_pairs` - pairs one insertion, deletion, substitution or
  adjacent swap apart, found through shared one-deletion variants.
* :func:`minhash_pairs` - approximate Jaccard pairs by MinHash banding.

All are joins on a block key (``by``) plus a token, so the work is spread
over many shuffle keys. In the prefix joins a token held by many sets is
further split into salt buckets sized by its known frequency (see
``SALT_TARGET``). Aggregates are dealt out evenly before they are joined to
the rows they come from (see :func:`spread`), so adaptive execution can split
the keys that stay hot there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namefold.session import new_run_dir
from namefold.sources.text_files import save_stage

_EPS = 1e-9


def spread(aggregate: DataFrame) -> DataFrame:
    """Deal aggregated rows out evenly, so that a join with them shuffles both of its
    sides. Adaptive execution splits a hot key only between two shuffles; it
    cannot when one side is read straight from an aggregate's partitions."""
    return aggregate.hint("rebalance")


def shuffled(side: DataFrame) -> DataFrame:
    """Mark one side of a join, so that the join shuffles both sides and broadcasts neither.

    Spark judges a stored table by its compressed files and does not count the rows that
    unfolding an array adds. It would gather such a side on the driver at many times the
    size that it allows for a broadcast."""
    return side.hint("merge")


def _number_words(tokens: DataFrame, by: str) -> DataFrame:
    """(by, word, df, number): how many sets of the block hold the word, and a number that stands for it.

    Numbers are shorter than words and faster to compare. The table is stored, so that a
    word has one number wherever it is read."""
    counts = tokens.groupBy(by, "word").agg(F.count(F.lit(1)).alias("df"))
    return save_stage(counts.withColumn("number", F.monotonically_increasing_id()), f"{new_run_dir(tokens.sparkSession, 'words')}/numbers")


# Posting rows per task and key that a join may gather before a hot word is
# split: a word held by ``df`` sets of a block gets ceil(df / SALT_TARGET)
# salt buckets. The probe side hashes each set into one bucket and the index
# side is copied into every bucket, so each pair still meets exactly once
# while a hot word's pairs are spread over many tasks. Cold words keep one
# bucket and are not copied. :func:`jaccard_pairs` copies both sides alike.
SALT_TARGET = 4096


def _ordered_sets(tokens: DataFrame, freq: DataFrame, by: str, ident: str) -> DataFrame:
    """One row per set with the numbers of its words ordered rarest first and their frequencies."""
    ranked = tokens.join(shuffled(freq), [by, "word"])
    return (ranked.groupBy(by, ident)
            .agg(F.sort_array(F.collect_list(F.struct("df", "number"))).alias("_ws"))
            .select(by, ident, F.transform("_ws", lambda s: s["number"]).alias("words"),
                    F.transform("_ws", lambda s: s["df"]).alias("dfs")))


def _jaccard_prefix(words: Column, threshold: float) -> Column:
    n = F.size(words)
    keep = n - F.ceil(F.lit(threshold) * n - F.lit(_EPS)) + 1
    return F.slice(words, 1, F.greatest(keep, F.lit(1)).cast("int"))


def _explode_prefix(sets: DataFrame, keep: list[str], salt_target: int) -> DataFrame:
    """One row per prefix word, with the number of salt buckets of its posting list and
    how many words of its set are left from there on (``rest``)."""
    rows = sets.select(*keep, "dfs", F.posexplode("prefix").alias("_pos", "word"))
    buckets = F.greatest(F.lit(1), F.ceil(F.element_at("dfs", F.col("_pos") + 1) / F.lit(salt_target)))
    return rows.withColumn("buckets", buckets.cast("int")).withColumn("rest", F.size("words") - F.col("_pos")).drop("_pos", "dfs")


def _postings(sets: DataFrame, by: str, ident: str, threshold: float, salt_target: int) -> DataFrame:
    with_prefix = sets.withColumn("prefix", _jaccard_prefix(F.col("words"), threshold))
    return _explode_prefix(with_prefix, [by, ident, "words"], salt_target)


def _probe_side(post: DataFrame, ident: str) -> DataFrame:
    """Each posting row in one salt bucket, chosen by hashing the set id."""
    return post.withColumn("salt", F.pmod(F.xxhash64(ident), F.col("buckets")).cast("int"))


def _index_side(post: DataFrame) -> DataFrame:
    """Each posting row copied into every salt bucket of its word."""
    return post.withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("buckets") - 1)))


def _pair_cells(post: DataFrame, ident: str) -> DataFrame:
    """Each posting row in one cell for each pair of its own salt bucket with a bucket of its word.

    Two sets of a word meet in the cell of their two buckets. Both sides of a join of
    sets with each other are then the same rows, which Spark shuffles only once."""
    own = F.pmod(F.xxhash64(ident), F.col("buckets")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("buckets") - 1))
    return post.withColumn("own", own).withColumn("other", other).select(
        "*", _cell(F.col("own"), F.col("other")).alias("cell")).drop("other", "buckets")


def _cell(a: Column, b: Column) -> Column:
    return F.greatest(a, b).cast("long") * (F.greatest(a, b) + 1) + F.least(a, b)


def _first_shared() -> Column:
    """True at the first word that x and y share. Words before it would be in both prefixes too."""
    return F.element_at(F.array_intersect("x.words", "y.words"), 1) == F.col("x.word")


def _can_reach(threshold: float) -> list[Column]:
    """What x and y need to reach the threshold if ``word`` is the first that they share: sets of
    like size, and enough words from there on. Tested before any words are compared."""
    nx, ny = F.size("x.words"), F.size("y.words")
    return [ny >= F.lit(threshold) * nx - _EPS, nx >= F.lit(threshold) * ny - _EPS,
            F.least("x.rest", "y.rest") * F.lit(1 + threshold) >= F.lit(threshold) * (nx + ny) - _EPS]


def _jaccard_of(x: str, y: str) -> tuple[Column, Column]:
    inter = F.size(F.array_intersect(F.col(f"{x}.words"), F.col(f"{y}.words")))
    union = F.size(f"{x}.words") + F.size(f"{y}.words") - inter
    return inter, union


def jaccard_pairs(sets: DataFrame, threshold: float, by: str = "area", ident: str = "key",
                  words: str = "profile", salt_target: int | None = None) -> DataFrame:
    """Pairs (by, a, b, sim) of sets in one block with a < b and Jaccard >= threshold.

    ``sets`` has one row per (by, ident) and an array of distinct words."""
    tokens = sets.select(by, ident, F.explode(words).alias("word"))
    ordered = _ordered_sets(tokens, _number_words(tokens, by), by, ident)
    post = _postings(ordered, by, ident, threshold, salt_target or SALT_TARGET)
    cells = _pair_cells(post, ident)
    cond = [F.col(f"x.{by}") == F.col(f"y.{by}"), F.col("x.word") == F.col("y.word"), F.col("x.cell") == F.col("y.cell"),
            F.col("x.cell") == _cell(F.col("x.own"), F.col("y.own")), F.col(f"x.{ident}") < F.col(f"y.{ident}"),
            *_can_reach(threshold)]
    joined = cells.alias("x").join(shuffled(cells.alias("y")), cond).where(_first_shared())
    inter, union = _jaccard_of("x", "y")
    return (joined.select(F.col(f"x.{by}").alias(by), F.col(f"x.{ident}").alias("a"),
                          F.col(f"y.{ident}").alias("b"), inter.alias("_i"), union.alias("_u"))
            .where(F.col("_i") >= F.lit(threshold) * F.col("_u") - _EPS)
            .select(by, "a", "b", (F.col("_i") / F.col("_u")).alias("sim")))


def jaccard_join(left: DataFrame, right: DataFrame, threshold: float, by: str,
                 left_id: str, right_id: str, words: str = "words", salt_target: int | None = None) -> DataFrame:
    """Pairs (by, left_id, right_id, sim) of a left and a right set in one block
    with Jaccard >= threshold. Both sides are ordered by the block's combined
    word frequencies, so the prefixes agree."""
    lt = left.select(by, F.col(left_id).alias("_id"), F.explode(words).alias("word"))
    rt = right.select(by, F.col(right_id).alias("_id"), F.explode(words).alias("word"))
    freq = _number_words(lt.unionByName(rt), by)
    target = salt_target or SALT_TARGET
    lp = _probe_side(_postings(_ordered_sets(lt, freq, by, "_id"), by, "_id", threshold, target), "_id").alias("x")
    rp = _index_side(_postings(_ordered_sets(rt, freq, by, "_id"), by, "_id", threshold, target)).alias("y")
    cond = [F.col(f"x.{by}") == F.col(f"y.{by}"), F.col("x.word") == F.col("y.word"),
            F.col("x.salt") == F.col("y.salt"), *_can_reach(threshold)]
    joined = lp.join(shuffled(rp), cond).where(_first_shared())
    inter, union = _jaccard_of("x", "y")
    return (joined.select(F.col(f"x.{by}").alias(by), F.col("x._id").alias(left_id),
                          F.col("y._id").alias(right_id), inter.alias("_i"), union.alias("_u"))
            .where(F.col("_i") >= F.lit(threshold) * F.col("_u") - _EPS)
            .select(by, left_id, right_id, (F.col("_i") / F.col("_u")).alias("sim")))


def weighted_vectors(sets: DataFrame, weights: DataFrame, by: str = "area", ident: str = "key",
                     words: str = "profile", weight: str = "idf", count: str = "profile_count") -> DataFrame:
    """One row per set: its words ordered by weight descending (ties by word),
    the aligned weights, the words' set counts (for salting) and the squared norm."""
    tokens = sets.select(by, ident, F.explode(words).alias("word"))
    df = F.col(count) if count in weights.columns else F.lit(1)
    w = weights.select(by, "word", F.col(weight).cast("double").alias("w"), df.cast("long").alias("df"))
    ranked = tokens.join(shuffled(w), [by, "word"])
    vec = (ranked.groupBy(by, ident)
           .agg(F.sort_array(F.collect_list(F.struct((-F.col("w")).alias("nw"), "word", "df"))).alias("_ws")))
    return vec.select(
        by, ident,
        F.transform("_ws", lambda s: s["word"]).alias("words"),
        F.transform("_ws", lambda s: -s["nw"]).alias("weights"),
        F.transform("_ws", lambda s: s["df"]).alias("dfs"),
    ).withColumn("norm_sq", F.aggregate("weights", F.lit(0.0), lambda acc, x: acc + x * x))


def _cosine_prefix(threshold: float) -> Column:
    ws = F.col("weights")
    n = F.size(ws)
    suffix = F.transform(ws, lambda _x, i: F.aggregate(F.slice(ws, i + 1, n), F.lit(0.0),
                                                      lambda acc, v: acc + v * v))
    bound = F.lit(threshold * threshold) * F.col("norm_sq") * F.lit(1 - 1e-9)
    keep = F.size(F.filter(suffix, lambda s: s >= bound))
    return F.slice(F.col("words"), 1, F.greatest(keep, F.lit(1)))


def cosine_pairs(vectors: DataFrame, threshold: float, by: str = "area", ident: str = "key",
                 salt_target: int | None = None) -> DataFrame:
    """Pairs (by, a, b, sim) with a < b and cosine >= threshold, from :func:`weighted_vectors`.

    Zero vectors match nothing. The shared-word dot product is exact."""
    v = vectors.where(F.col("norm_sq") > 0).withColumn("prefix", _cosine_prefix(threshold))
    post = _explode_prefix(v, [by, ident, "words", "weights", "norm_sq"], salt_target or SALT_TARGET)
    x, y = _probe_side(post, ident).alias("x"), _index_side(post).alias("y")
    cond = [F.col(f"x.{by}") == F.col(f"y.{by}"), F.col("x.word") == F.col("y.word"),
            F.col("x.salt") == F.col("y.salt"), F.col(f"x.{ident}") < F.col(f"y.{ident}")]
    joined = x.join(shuffled(y), cond).where(_first_shared())
    shared = F.array_intersect("x.words", "y.words")
    dot = F.aggregate(shared, F.lit(0.0), lambda acc, wd: acc + F.pow(
        F.element_at(F.col("x.weights"), F.array_position(F.col("x.words"), wd).cast("int")), 2))
    sim = dot / F.sqrt(F.col("x.norm_sq") * F.col("y.norm_sq"))
    return (joined.select(F.col(f"x.{by}").alias(by), F.col(f"x.{ident}").alias("a"),
                          F.col(f"y.{ident}").alias("b"), sim.alias("sim"))
            .where(F.col("sim") >= threshold - _EPS))


# ---------------------------------------------------------------------------
# String distances
# ---------------------------------------------------------------------------

def _max_edits(length: Column, ratio: float) -> Column:
    return F.floor(length * F.lit(ratio) + F.lit(1e-7)).cast("int")


def _segments_sql(length: str, k: str) -> str:
    """SQL array of (i, start0, len) for the k+1 even segments of a word of length ``length``."""
    q = f"({length} div ({k} + 1))"
    r = f"({length} % ({k} + 1))"
    return (f"transform(sequence(0, {k}), i -> named_struct("
            f"'i', i, "
            f"'start0', i * {q} + greatest(0, i - ({k} + 1 - {r})), "
            f"'len', {q} + if(i >= {k} + 1 - {r}, 1, 0)))")


def _segment_index(words: DataFrame, by: str, ratio: float) -> DataFrame:
    """(by, a, L, seg_no, seg): the k+1 segments of every word that allows k >= 1 edits."""
    return (words.withColumn("k", _max_edits(F.col("n"), ratio))
            .where(F.col("k") >= 1)
            .select(by, "w", "n", "k", F.explode(F.expr(_segments_sql("n", "k"))).alias("s"))
            .select(by, F.col("w").alias("a"), F.col("n").alias("L"), F.col("s.i").alias("seg_no"),
                    F.expr("substring(w, s.start0 + 1, s.len)").alias("seg")))


def _segment_probes(words: DataFrame, by: str, ratio: float) -> DataFrame:
    """(by, b, L, seg_no, seg): for each word, the substrings that can meet a
    segment of a longer-or-equal word of length L within k(L) edits."""
    kL = f"cast(floor(L * {ratio!r} + 1e-7) as int)"
    probe_sql = (
        f"flatten(transform("
        f"  filter(sequence(n, cast(floor(n / (1 - {ratio!r})) as int) + 1), L -> L - {kL} <= n AND {kL} >= 1),"
        f"  L -> flatten(transform({_segments_sql('L', kL)}, s ->"
        f"       transform("
        f"         filter(sequence(greatest(0, s.start0 - ({kL} + L - n) div 2),"
        f"                         least(n - s.len, s.start0 + ({kL} - L + n) div 2) + 1),"
        f"                p -> p <= least(n - s.len, s.start0 + ({kL} - L + n) div 2)"
        f"                     AND p >= greatest(0, s.start0 - ({kL} + L - n) div 2)),"
        f"         p -> named_struct('L', L, 'seg_no', s.i, 'seg', substring(w, p + 1, s.len)))))))"
    )
    return (words.select(by, F.col("w").alias("b"), F.explode(F.expr(probe_sql)).alias("p"))
            .select(by, "b", F.col("p.L").alias("L"), F.col("p.seg_no").alias("seg_no"),
                    F.col("p.seg").alias("seg")))


def _segment_join(index: DataFrame, probes: DataFrame, by: str, salt_target: int) -> DataFrame:
    """Join index segments with probe substrings on (block, L, segment number, text).

    Short segments (one or two characters) are shared by many words of a big
    block. Keys with more than ``salt_target`` index rows are split into
    ceil(rows / salt_target) buckets: index rows are copied into every bucket
    and each probe row is hashed into one, so every pair still meets once. The
    table of hot keys is stored, so both sides salt by the same one."""
    keys = [by, "L", "seg_no", "seg"]
    hot = (index.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
           .where(F.col("_n") > salt_target)
           .select(*keys, F.ceil(F.col("_n") / F.lit(salt_target)).cast("int").alias("_buckets")))
    hot = save_stage(hot, f"{new_run_dir(index.sparkSession, 'hot-segments')}/keys")
    idx = (index.join(hot, keys, "left")
           .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce("_buckets", F.lit(1)) - 1)))
           .drop("_buckets"))
    prb = (probes.join(hot, keys, "left")
           .withColumn("_salt", F.pmod(F.xxhash64("b"), F.coalesce("_buckets", F.lit(1))).cast("int"))
           .drop("_buckets"))
    return idx.join(shuffled(prb), keys + ["_salt"]).drop("_salt")


def _word_base(words: DataFrame, by: str, word: str) -> DataFrame:
    return (words.select(by, F.col(word).alias("w")).distinct()
            .withColumn("n", F.length("w")).where(F.col("n") >= 1))


def _verified(cand: DataFrame, by: str, left: str, right: str, max_distance: float) -> DataFrame:
    longer = F.greatest(F.length(left), F.length(right))
    dist = F.levenshtein(left, right) / longer
    return cand.select(by, left, right, dist.alias("distance")).where(F.col("distance") <= max_distance)


def edit_distance_pairs(words: DataFrame, max_distance: float, by: str = "area", word: str = "word",
                        salt_target: int | None = None) -> DataFrame:
    """Pairs (by, a, b, distance) of distinct words a < b in one block with
    Levenshtein distance / longer length <= max_distance.

    Filter: with k the edits allowed at the longer length L and d = L - l
    the length difference, one of the longer word's k+1 segments appears
    unchanged in the shorter word, shifted by x with -(k+d)/2 <= x <= (k-d)/2
    (edits before and after the segment must add up to -d within k). Both
    sides are keyed by (block, length, segment number, segment text);
    candidates are verified with Spark's ``levenshtein``."""
    base = _word_base(words, by, word)
    target = salt_target or SALT_TARGET
    cand = (_segment_join(_segment_index(base, by, max_distance), _segment_probes(base, by, max_distance),
                          by, target)
            .where(F.col("a") != F.col("b"))
            .select(by, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct())
    return _verified(cand, by, "a", "b", max_distance)


def edit_distance_join(left: DataFrame, right: DataFrame, max_distance: float, by: str = "area",
                       left_word: str = "word", right_word: str = "word",
                       salt_target: int | None = None) -> DataFrame:
    """Pairs (by, a, b, distance) of a left word a and a right word b of the same
    block with Levenshtein distance / longer length <= max_distance (equal words
    give distance 0). The longer word of a pair is the indexed one, so each side
    is indexed and probed by the other, and the two halves are united."""
    lb, rb = _word_base(left, by, left_word), _word_base(right, by, right_word)
    target = salt_target or SALT_TARGET
    right_longer = (_segment_join(_segment_index(rb, by, max_distance), _segment_probes(lb, by, max_distance),
                                  by, target)
                    .select(by, F.col("b").alias("a"), F.col("a").alias("b")))
    left_longer = (_segment_join(_segment_index(lb, by, max_distance), _segment_probes(rb, by, max_distance),
                                 by, target)
                   .select(by, "a", "b"))
    equal = lb.join(rb.select(by, "w"), [by, "w"]).select(by, F.col("w").alias("a"), F.col("w").alias("b"))
    cand = right_longer.unionByName(left_longer).unionByName(equal).distinct()
    return _verified(cand, by, "a", "b", max_distance)


def _deletions(words: DataFrame, by: str, word: str) -> DataFrame:
    """(by, w, pos, v): each distinct word itself (pos -1) and without the character at pos."""
    base = words.select(by, F.col(word).alias("w")).distinct().where(F.length("w") >= 1)
    return base.select(
        by, "w",
        F.explode(F.expr(
            "concat(array(named_struct('pos', -1, 'v', w)),"
            " transform(sequence(1, length(w)), i -> named_struct('pos', i,"
            "   'v', concat(substring(w, 1, i - 1), substring(w, i + 1)))))")).alias("d"),
    ).select(by, "w", F.col("d.pos").alias("pos"), F.col("d.v").alias("v"))


def one_edit_pairs(words: DataFrame, by: str = "area", word: str = "word") -> DataFrame:
    """Pairs (by, a, b, edit) of distinct words a < b exactly one edit apart:
    'indel', 'substitution' or 'transposition' (swap of two adjacent different
    characters). Characters are code points; case and accents matter."""
    variants = _deletions(words, by, word)
    return _one_edit(variants.alias("x"), variants.alias("y"), by, F.col("x.w") < F.col("y.w"))


def one_edit_join(left: DataFrame, right: DataFrame, by: str = "area", word: str = "word") -> DataFrame:
    """Pairs (by, a, b, edit) of a left word a and a right word b exactly one edit apart, as in :func:`one_edit_pairs`."""
    return _one_edit(_deletions(left, by, word).alias("x"), _deletions(right, by, word).alias("y"), by, F.col("x.w") != F.col("y.w"))


def _one_edit(x: DataFrame, y: DataFrame, by: str, pair: Column) -> DataFrame:
    joined = x.join(shuffled(y), [F.col(f"x.{by}") == F.col(f"y.{by}"), F.col("x.v") == F.col("y.v"), pair])
    lx, ly = F.length("x.w"), F.length("y.w")
    i = F.least("x.pos", "y.pos")
    swapped = F.concat(F.expr("substring(x.w, 1, least(x.pos, y.pos) - 1)"),
                       F.expr("substring(x.w, least(x.pos, y.pos) + 1, 1)"),
                       F.expr("substring(x.w, least(x.pos, y.pos), 1)"),
                       F.expr("substring(x.w, least(x.pos, y.pos) + 2)"))
    edit = (F.when((lx != ly) & ((F.col("x.pos") == -1) | (F.col("y.pos") == -1)), F.lit("indel"))
            .when((lx == ly) & (F.col("x.pos") == F.col("y.pos")) & (F.col("x.pos") >= 1), F.lit("substitution"))
            .when((lx == ly) & (F.abs(F.col("x.pos") - F.col("y.pos")) == 1) & (i >= 1)
                  & (swapped == F.col("y.w")), F.lit("transposition")))
    return (joined.select(F.col(f"x.{by}").alias(by), F.col("x.w").alias("a"), F.col("y.w").alias("b"),
                          edit.alias("edit"))
            .where(F.col("edit").isNotNull()).distinct())


# ---------------------------------------------------------------------------
# Approximate set similarity
# ---------------------------------------------------------------------------

def minhash_pairs(sets: DataFrame, threshold: float = 0.5, bands: int = 48, rows: int = 5,
                  by: str = "area", ident: str = "key", words: str = "profile", seed: int = 7) -> DataFrame:
    """Approximate (by, a, b, sim) pairs with Jaccard >= threshold by MinHash LSH.

    Each set gets ``bands * rows`` min-hashes; sets agreeing on all hashes of
    some band become candidates, and every candidate is verified exactly, so
    results are a subset of the exact pairs. With 48 bands of 5 rows a pair
    at similarity 0.5 is found with probability 1 - (1 - 0.5^5)^48 = 0.78,
    and at 0.7 with probability above 0.999. Sets that share one word of seven
    become candidates in 3 of 1,000 cases, so common words cost little."""
    nh = bands * rows
    sig = sets.select(
        by, ident, F.col(words).alias("words"),
        F.transform(F.sequence(F.lit(0), F.lit(nh - 1)),
                    lambda h: F.array_min(F.transform(F.col(words),
                                                      lambda w: F.xxhash64(w, h + F.lit(seed))))).alias("sig"))
    banded = sig.select(
        by, ident, "words",
        F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                                 lambda b: F.xxhash64(F.slice("sig", b * rows + 1, rows)))).alias("band", "bucket"))
    x, y = banded.alias("x"), banded.alias("y")
    cand = (x.join(shuffled(y), [F.col(f"x.{by}") == F.col(f"y.{by}"), F.col("x.band") == F.col("y.band"),
                       F.col("x.bucket") == F.col("y.bucket"), F.col(f"x.{ident}") < F.col(f"y.{ident}")])
            .select(F.col(f"x.{by}").alias(by), F.col(f"x.{ident}").alias("a"), F.col(f"y.{ident}").alias("b"),
                    F.col("x.words").alias("wa"), F.col("y.words").alias("wb"))
            .dropDuplicates([by, "a", "b"]))
    inter = F.size(F.array_intersect("wa", "wb"))
    union = F.size("wa") + F.size("wb") - inter
    return (cand.select(by, "a", "b", (inter / union).alias("sim"))
            .where(F.col("sim") >= threshold - _EPS))
