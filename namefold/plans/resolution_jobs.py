"""Similarity, clustering and linking jobs over the survey profiles.

:class:`Stages` stores each intermediate table once per run (under a fresh
folder in the shared checkpoint folder) and hands the stored table to the
next stage, so long chains restart from disk rather than recompute their
lineage, and every public job function reuses the same building blocks.

Jobs that are given the same ``store`` folder share these tables: the first one
builds them, later ones read them, and changed input files lead to new ones.
Take a new folder after a change of the settings below.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namefold.functions import phonetic, text
from namefold.operators import graph, lexicon, readings, repair, resolve, review, same_school, setjoin, softmatch, survey, wordpairs
from namefold.plans import lexicon_jobs, load_jobs, official_jobs, survey_jobs
from namefold.session import new_run_dir
from namefold.sources import tables
from namefold.sources.store import input_version, shared_table
from namefold.sources.text_files import save_stage

PAIR_THRESHOLD = 0.5
EDIT_RATIO = 0.34
MIN_PTS = 3
LINK_THRESHOLD = 0.5
MOVE_THRESHOLD = 0.8


class Stages:
    """Stored stages of one resolution run over the tables in ``base_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str, job: str = "resolution", store: str | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.run_dir = new_run_dir(spark, job)
        self.store = store
        self.version = input_version(spark, base_dir, tables.SCHEMAS) if store else None

    def _store(self, build: Callable[[], DataFrame], name: str) -> DataFrame:
        if self.store:
            return shared_table(self.spark, f"{self.store}/{self.version}/{type(self).__name__}/{name}", build)
        return save_stage(build(), f"{self.run_dir}/{name}")

    def _shared(self, name: str) -> DataFrame:
        """One of the tables that all jobs with this store share."""
        return load_jobs.shared_table(self.spark, self.base_dir, name, f"{self.store}/shared_tables")

    @cached_property
    def named(self) -> DataFrame:
        if self.store:
            return self._shared("survey_names")
        return self._store(lambda: survey_jobs.named(self.spark, self.base_dir), "normalized_names")

    @cached_property
    def groups(self) -> DataFrame:
        return survey.group_normalized(self.named)

    @cached_property
    def profiles(self) -> DataFrame:
        """(area, profile, normalized_count, name_count, occurrences, key, n).

        The numbers ``n`` rise with area and key. Pairs and clusters are kept as numbers,
        a fraction of the size of the keys."""
        ordered = lambda: survey.group_profiles(self.groups).orderBy("area", text.profile_key("profile"))
        return self._store(lambda: survey.with_key(ordered()).withColumn("n", F.monotonically_increasing_id()), "profiles")

    def _named_ends(self, rows: DataFrame, *columns: str) -> DataFrame:
        """``rows`` with the key of a profile in place of its number in each of the columns, and the area of the last one."""
        for c in columns:
            keys = self.profiles.select(F.col("n").alias(c), "area", F.col("key").alias("key of it"))
            rows = rows.drop("area").join(setjoin.shuffled(keys), c).drop(c).withColumnRenamed("key of it", c)
        return rows

    @cached_property
    def idf(self) -> DataFrame:
        return self._store(lambda: survey.word_idf(self.profiles), "area_words")

    @cached_property
    def links(self) -> DataFrame:
        """(u, v, sim): the numbers of similar profiles."""
        return self._store(lambda: setjoin.jaccard_pairs(self.profiles, PAIR_THRESHOLD, ident="n").select(
            F.col("a").alias("u"), F.col("b").alias("v"), "sim"), "jaccard_pairs")

    @cached_property
    def pairs(self) -> DataFrame:
        return self._named_ends(self.links.select(F.col("u").alias("a"), F.col("v").alias("b"), "sim"), "a", "b").select(
            "area", "a", "b", "sim")

    @cached_property
    def grouped(self) -> DataFrame:
        """(n, cluster, role): the clusters by number."""
        return self._store(lambda: graph.density_clusters(self.profiles, self.links, MIN_PTS), "numbered_clusters")

    @cached_property
    def clusters(self) -> DataFrame:
        return self._store(lambda: self._named_ends(self.grouped.withColumnRenamed("n", "key"), "key", "cluster").select(
            "area", "key", "cluster", "role"), "clusters")

    @cached_property
    def medoids(self) -> DataFrame:
        def build() -> DataFrame:
            members = self.grouped.join(setjoin.shuffled(self.profiles.where("area is not null").select("n", "occurrences")), "n")
            central = self._named_ends(resolve.central_members(members, self.links), "cluster", "medoid")
            return resolve.show_spelling(central, resolve.commonest_spelling(self.named))

        return self._store(build, "medoids")

    @cached_property
    def register(self) -> DataFrame:
        if self.store:
            return self._shared("register")
        return self._store(lambda: official_jobs.register(self.spark, self.base_dir), "register")

    @cached_property
    def linked(self) -> DataFrame:
        return self._store(lambda: resolve.link_to_register(self.medoids, self.register, LINK_THRESHOLD), "linked")

    @cached_property
    def neighbors(self) -> DataFrame:
        return tables.load(self.spark, self.base_dir, "area_neighbors")

    @cached_property
    def reassigned(self) -> DataFrame:
        return self._store(lambda: resolve.reassign_areas(self.linked, self.medoids, self.neighbors, MOVE_THRESHOLD),
                           "reassigned")

    @cached_property
    def mapping(self) -> DataFrame:
        return self._store(lambda: resolve.name_mapping(self.named, self.clusters, self.linked), "name_mapping")

    @cached_property
    def words(self) -> DataFrame:
        return self.idf.select("area", "word")

    @cached_property
    def edit_pairs(self) -> DataFrame:
        return setjoin.edit_distance_pairs(self.words, EDIT_RATIO)

    @cached_property
    def transposed(self) -> DataFrame:
        return self._store(lambda: setjoin.one_edit_pairs(self.words), "one_edit_pairs")

    @cached_property
    def cooccurrence(self) -> DataFrame:
        return wordpairs.word_cooccurrence(self.profiles)

    @cached_property
    def variants(self) -> DataFrame:
        return self._store(lambda: wordpairs.word_variants(self.edit_pairs, self.cooccurrence), "variants")

    @cached_property
    def tfidf_pairs(self) -> DataFrame:
        vectors = setjoin.weighted_vectors(self.profiles, self.idf)
        return self._store(lambda: setjoin.cosine_pairs(vectors, PAIR_THRESHOLD), "tfidf_pairs")

    @cached_property
    def known(self) -> DataFrame:
        if self.store:
            return lexicon.known_words(self._shared("dictionary"), self._shared("personal_names"))
        return lexicon_jobs.known(self.spark, self.base_dir)

    @cached_property
    def labels(self) -> DataFrame:
        verdicts = review.pair_verdicts(tables.load(self.spark, self.base_dir, "reviewed_pairs"))
        return review.labelled_pairs(verdicts)


class CorrectedStages(Stages):
    """The same stages over corrected names, with clusters that never mix numbers."""

    @cached_property
    def named(self) -> DataFrame:
        typed = Stages(self.spark, self.base_dir, job="typed_names", store=self.store)
        spelled = self._store(lambda: repair.correct_spelling(typed.groups, typed.known, typed.variants, typed.transposed),
                              "spelled")
        whole = repair.repair_word_breaks(spelled.select("area", F.col("corrected_name").alias("normalized_name")).distinct(),
                                          self.known)
        full = repair.expand_short_words(whole.select("area", "normalized_name", "repaired_name"),
                                         tables.load(self.spark, self.base_dir, "abbreviations"))
        corrected = (spelled.join(setjoin.shuffled(full.withColumnRenamed("normalized_name", "corrected_name")), ["area", "corrected_name"])
                     .select("area", "normalized_name", "full_name"))
        # Letter case, accents and the sign before a number do not tell schools apart.
        plain = F.regexp_replace(F.upper(text.fold_accents("full_name")), r"(?<!\S)(N|NO|NR|NRO|NUM|NUMERO) (?=[0-9])", "")
        return self._store(lambda: typed.named.join(setjoin.shuffled(corrected), ["area", "normalized_name"])
                           .withColumn("normalized_name", plain).drop("full_name"), "normalized_names")

    @cached_property
    def pairs(self) -> DataFrame:
        numbers = [resolve.number_words(text.key_words(side)) for side in ("a", "b")]
        return self._store(lambda: self.tfidf_pairs.where(numbers[0] == numbers[1]), "numbered_pairs")

    @cached_property
    def links(self) -> DataFrame:
        ends = [setjoin.shuffled(self.profiles.select("area", F.col("key").alias(c), F.col("n").alias(n))) for c, n in (("a", "u"), ("b", "v"))]
        return self._store(lambda: self.pairs.join(ends[0], ["area", "a"]).join(ends[1], ["area", "b"]).select("u", "v", "sim"), "links")

    @cached_property
    def linked(self) -> DataFrame:
        return self._store(lambda: resolve.link_to_register(self.medoids, self.register, LINK_THRESHOLD, keep_numbers=True), "linked")


def jaccard_profile_pairs(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    return Stages(spark, base_dir, store=store).pairs


def tfidf_cosine_pairs(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    return Stages(spark, base_dir, store=store).tfidf_pairs


def minhash_profile_pairs(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    return setjoin.minhash_pairs(Stages(spark, base_dir, store=store).profiles, PAIR_THRESHOLD)


def soft_tfidf_pairs(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    st = Stages(spark, base_dir, store=store)
    sims = wordpairs.variant_similarities(st.variants, st.transposed)
    return softmatch.soft_tfidf_pairs(st.profiles, st.idf, sims, PAIR_THRESHOLD)


def nearest_profiles(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    st = Stages(spark, base_dir, store=store)
    nearest = softmatch.nearest_profiles(st.profiles, f"{st.run_dir}/nearest", ident="n")
    return st._named_ends(nearest.withColumnRenamed("n", "key"), "key", "neighbor").select("area", "key", "rank", "neighbor", "sim")


def dbscan_clusters(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    return Stages(spark, base_dir, store=store).clusters


STRICT_THRESHOLD = 0.6


def cluster_stability(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """(area, cluster, members, strict_clusters): clusters whose profiles fall into
    more than one cluster when pairs must reach the stricter threshold.

    The stricter pairs are a filter of the stored ones, so the second
    clustering needs no new pair join."""
    st = Stages(spark, base_dir, store=store)
    strict_links = st.links.where(F.col("sim") >= STRICT_THRESHOLD - 1e-9)
    strict = graph.density_clusters(st.profiles, strict_links, MIN_PTS).select("n", F.col("cluster").alias("strict_cluster"))
    split = (st.grouped.join(setjoin.shuffled(strict), "n")
             .groupBy("cluster")
             .agg(F.count(F.lit(1)).alias("members"), F.count_distinct("strict_cluster").alias("strict_clusters"))
             .where(F.col("strict_clusters") > 1))
    return st._named_ends(split, "cluster").select("area", "cluster", "members", "strict_clusters")


def similarity_components(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    st = Stages(spark, base_dir, store=store)
    comp = graph.connected_components(st.profiles, st.tfidf_pairs)
    size = comp.groupBy("area", "component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(size, ["area", "component"]).select("area", "key", "component", "size")


def cluster_medoids(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    return Stages(spark, base_dir, store=store).medoids


def register_linking(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    return Stages(spark, base_dir, store=store).linked


def register_update_relinks(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Clusters whose official school changes with the later register."""
    st = Stages(spark, base_dir, store=store)
    later = save_stage(official_jobs.register(spark, base_dir, "register_extract_later"), f"{st.run_dir}/later_register")
    return resolve.changed_links(st.linked, st.medoids, st.register, later, LINK_THRESHOLD)


def area_reassignment(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    return Stages(spark, base_dir, store=store).reassigned.drop("assigned_cluster")


def misfiled_school_links(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """The official code of every cluster that was filed in the wrong area."""
    st = Stages(spark, base_dir, store=store)
    return (resolve.moved_links(st.reassigned, st.linked)
            .join(st.medoids.select("area", "cluster", "name", "occurrences"), ["area", "cluster"])
            .select("area", "cluster", "name", "occurrences", "assigned_area", "assigned_cluster", "code"))


def link_accuracy_eval(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """How many reviewed names are mapped to the official code that reviewers gave them."""
    return review.link_accuracy(tables.load(spark, base_dir, "reviewed_links"), Stages(spark, base_dir, store=store).mapping)


def standard_name_mapping(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """The lookup table: every typed name to its cluster, medoid and official code."""
    return Stages(spark, base_dir, store=store).mapping


def abbreviation_mining(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Abbreviations and their full forms, learned from the typed and official names of each school."""
    st = Stages(spark, base_dir, store=store)
    return lexicon.mine_abbreviations(st.mapping.select("code", "name").unionByName(st.register.select("code", "name")))


def area_link_coverage(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    return resolve.link_coverage(Stages(spark, base_dir, store=store).mapping)


def unlisted_school_candidates(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    st = Stages(spark, base_dir, store=store)
    return resolve.unlisted_candidates(st.linked, st.medoids, st.reassigned)


def register_unseen_schools(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    st = Stages(spark, base_dir, store=store)
    return resolve.unseen_schools(st.register, st.linked)


def name_resolution_job(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """End to end: every typed name with its cluster, the area it belongs to and its official code.

    Names are corrected first (misspelled words, broken words, abbreviations).
    Profiles of corrected names are paired by idf-weighted similarity, and only
    those with the same numbers, so that 12 DE ABRIL and 13 DE ABRIL stay apart.
    A cluster filed in the wrong area gets the code of the school it belongs to."""
    st = CorrectedStages(spark, base_dir, job="name_resolution", store=store)
    moved = resolve.moved_links(st.reassigned, st.linked).select(
        "area", "cluster", "assigned_area", F.col("code").alias("moved_code"))
    return (st.mapping.join(moved, ["area", "cluster"], "left")
            .select("area", "name", "occurrences", "cluster", "medoid", F.coalesce("code", "moved_code").alias("code"),
                    F.coalesce("assigned_area", "area").alias("assigned_area")))


def exact_register_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    return resolve.exact_matches(survey_jobs.groups(spark, base_dir), official_jobs.register(spark, base_dir))


def adjacent_area_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return resolve.adjacent_duplicates(survey_jobs.profiles(spark, base_dir),
                                       tables.load(spark, base_dir, "area_neighbors"))


def word_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    return wordpairs.word_cooccurrence(survey_jobs.profiles(spark, base_dir))


def edit_distance_word_pairs(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    st = Stages(spark, base_dir, store=store)
    return st._store(lambda: st.edit_pairs, "edit_pairs")


def transposed_word_pairs(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    return Stages(spark, base_dir, store=store).transposed


def word_variant_pairs(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    return Stages(spark, base_dir, store=store).variants


def phonetic_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    groups = survey_jobs.groups(spark, base_dir)
    return (groups.select("area", "occurrences", phonetic.phonetic_key("normalized_name").alias("phonetic_key"))
            .groupBy("area", "phonetic_key")
            .agg(F.count(F.lit(1)).alias("name_count"), F.sum("occurrences").cast("bigint").alias("occurrences")))


def spelling_correction(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    st = Stages(spark, base_dir, store=store)
    return repair.correct_spelling(st.groups, st.known, st.variants, st.transposed)


def word_break_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    return repair.repair_word_breaks(survey_jobs.groups(spark, base_dir), lexicon_jobs.known(spark, base_dir))


def name_correction_job(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Profiles of the survey names after mending broken words and then spelling; the run folder keeps them as ``profiles``."""
    st = Stages(spark, base_dir, job="name_correction", store=store)
    return save_stage(repair.corrected_profiles(st.groups, st.known, EDIT_RATIO, st.run_dir), f"{st.run_dir}/profiles")


def whole_name_correction(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Each normalized name with its cheapest reading over splits, joins and misspellings."""
    st = Stages(spark, base_dir, store=store)
    return readings.correct_names(st.groups, st.known, st.cooccurrence, f"{st.run_dir}/readings")


def school_spellings(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """For each official code, the forms that name it and all spellings that they use."""
    st = Stages(spark, base_dir, store=store)
    return resolve.school_spellings(st.mapping, resolve.moved_links(st.reassigned, st.linked), st.register)


def survey_unknown_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return repair.unknown_word_counts(survey_jobs.groups(spark, base_dir), lexicon_jobs.known(spark, base_dir))


def reviewed_pair_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return review.conflicts(review.pair_verdicts(tables.load(spark, base_dir, "reviewed_pairs")))


def same_school_classifier(spark: SparkSession, base_dir: str, learn_until: str = "2003-11-01 00:00:00+00:00") -> DataFrame:
    """For each pair of names first reviewed at ``learn_until`` or later, the probability that both mean one school.

    The model learns from the pairs reviewed earlier and is stored in the run folder
    (``model``), to be loaded with ``PipelineModel.load``. No rows if it can't learn both answers."""
    verdicts = review.pair_verdicts(tables.load(spark, base_dir, "reviewed_pairs"))
    earlier = F.coalesce(F.col("first_reviewed") < F.lit(learn_until).cast("timestamp"), F.lit(False))
    labelled = review.labelled_pairs(verdicts.where(earlier))
    others = verdicts.where(~earlier).select(same_school.PAIR)
    model = same_school.learn(labelled)
    if model is None:
        return others.limit(0).select(*same_school.PAIR, F.lit(0.0).alias("probability"), F.lit(False).alias("same_school"))
    model.write().save(f"{new_run_dir(spark, 'same_school')}/model")
    return same_school.judge(others, model)


def cluster_quality_eval(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    st = Stages(spark, base_dir, store=store)
    return review.cluster_quality(st.labels, st.clusters)


def match_threshold_tuning(spark: SparkSession, base_dir: str) -> DataFrame:
    verdicts = review.pair_verdicts(tables.load(spark, base_dir, "reviewed_pairs"))
    return review.tune_threshold(review.labelled_pairs(verdicts))


# ---------------------------------------------------------------------------
# The results that plain SQL can state, in DuckDB dialect.
# ---------------------------------------------------------------------------

def _survey(body: str) -> str:
    return "WITH " + survey_jobs._CORPUS_CTE + body


def _survey_register(body: str) -> str:
    return "WITH " + survey_jobs._CORPUS_CTE + ", " + official_jobs._REGISTER_CTE + body


_COMPARISON = ("list_sort(list_distinct(regexp_extract_all(translate(upper(replace(replace({x}, '\"', ''), '''', '')),"
               " 'ÁÉÍÓÚÜ', 'AEIOUU'), '[\\p{{L}}\\p{{Nd}}]+')))")

EXACT_MATCHES_SQL = _survey_register(f"""
, l AS (SELECT area, normalized_name, array_to_string({_COMPARISON.format(x='normalized_name')}, ' ') AS k FROM groups),
r AS (SELECT area, code, array_to_string({_COMPARISON.format(x='name')}, ' ') AS k FROM reg)
SELECT DISTINCT l.area, l.normalized_name, r.code FROM l JOIN r ON l.area = r.area AND l.k = r.k WHERE l.k <> ''
""")

ADJACENT_DUPLICATES_SQL = _survey("""
, p AS (SELECT area, array_to_string(profile, ' ') AS profile_key, occurrences FROM profiles),
adj AS (SELECT DISTINCT area, neighbor FROM area_neighbors)
SELECT p.area, adj.neighbor, p.profile_key, p.occurrences, q.occurrences AS neighbor_occurrences
FROM p JOIN adj ON p.area = adj.area JOIN p q ON q.area = adj.neighbor AND q.profile_key = p.profile_key
""")

WORD_COOCCURRENCE_SQL = _survey("""
, one AS (SELECT area, profile, unnest(profile) AS a FROM profiles),
two AS (SELECT area, a, unnest(profile) AS b FROM one)
SELECT area, a, b, count(*)::BIGINT AS profile_count FROM two WHERE a < b GROUP BY area, a, b
""")

UNKNOWN_WORD_COUNTS_SQL = _survey(r"""
, known AS (
    SELECT DISTINCT translate(upper(word), 'ÁÉÈÍÓÚÜ', 'AEEIOUU') AS word FROM dictionary_words WHERE word IS NOT NULL
    UNION SELECT word FROM personal_names WHERE word IS NOT NULL
), w AS (SELECT area, occurrences, unnest(list_distinct(string_split(normalized_name, ' '))) AS word FROM groups)
SELECT area, word, count(*)::BIGINT AS names, sum(occurrences)::BIGINT AS occurrences
FROM w WHERE regexp_matches(word, '\p{L}') AND word NOT IN (SELECT word FROM known)
GROUP BY area, word
""")

PAIR_CONFLICTS_SQL = """
SELECT area, least(name_a, name_b) AS name_1, greatest(name_a, name_b) AS name_2,
       count(*)::BIGINT AS reviews,
       count(*) FILTER (WHERE same_school)::BIGINT AS yes,
       count(*) FILTER (WHERE NOT same_school)::BIGINT AS no
FROM reviewed_pairs GROUP BY ALL
HAVING count(*) FILTER (WHERE same_school) > 0 AND count(*) FILTER (WHERE NOT same_school) > 0
"""

_NORMALIZED_OF = ("nullif(array_to_string(regexp_extract_all(nullif(regexp_replace(regexp_replace("
                  "replace(replace({x}, '\"', ''), '''', ''), ' {{2,}}', ' ', 'g'), '^ | $', '', 'g'), ''),"
                  " '[\\p{{L}}\\p{{Nd}}]+'), ' '), '')")

THRESHOLD_TUNING_SQL = f"""
WITH v AS (
    SELECT area, least(name_a, name_b) AS n1, greatest(name_a, name_b) AS n2,
           count(*) FILTER (WHERE same_school) AS yes, count(*) FILTER (WHERE NOT same_school) AS no
    FROM reviewed_pairs GROUP BY ALL
), labelled AS (
    SELECT yes > no AS label, {_NORMALIZED_OF.format(x='n1')} AS a, {_NORMALIZED_OF.format(x='n2')} AS b
    FROM v WHERE yes <> no
), sets AS (
    SELECT label, list_distinct(string_split(a, ' ')) AS a, list_distinct(string_split(b, ' ')) AS b
    FROM labelled WHERE a IS NOT NULL AND b IS NOT NULL
), scored AS (
    SELECT label, len(list_intersect(a, b)) AS i, len(a) + len(b) - len(list_intersect(a, b)) AS u FROM sets
), per_t AS (
    SELECT t.t, count(*) FILTER (WHERE label AND i * 100 >= u * t.t) AS tp,
           count(*) FILTER (WHERE NOT label AND i * 100 >= u * t.t) AS fp,
           count(*) FILTER (WHERE label AND i * 100 < u * t.t) AS fn,
           count(*) AS pairs
    FROM scored, range(30, 100, 5) t(t) GROUP BY t.t
), measured AS (
    SELECT t / 100.0 AS threshold,
           CASE WHEN 2 * tp + fp + fn = 0 THEN NULL ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1,
           CASE WHEN tp + fp = 0 THEN NULL ELSE tp::DOUBLE / (tp + fp) END AS precision,
           CASE WHEN tp + fn = 0 THEN NULL ELSE tp::DOUBLE / (tp + fn) END AS recall,
           pairs::BIGINT AS pairs
    FROM per_t
)
SELECT threshold::DOUBLE AS threshold, f1, precision, recall, pairs FROM measured
ORDER BY coalesce(f1, -1) DESC, threshold DESC LIMIT 1
"""

JACCARD_PAIRS_SQL = _survey("""
, p AS (SELECT area, array_to_string(profile, ' ') AS k, profile FROM profiles)
SELECT x.area, x.k AS a, y.k AS b,
       len(list_intersect(x.profile, y.profile)) / (len(x.profile) + len(y.profile) - len(list_intersect(x.profile, y.profile)))::DOUBLE AS sim
FROM p x JOIN p y ON x.area = y.area AND x.k < y.k
WHERE 2 * len(list_intersect(x.profile, y.profile)) >= len(x.profile) + len(y.profile) - len(list_intersect(x.profile, y.profile))
""")

TFIDF_PAIRS_SQL = _survey("""
, words AS (SELECT area, array_to_string(profile, ' ') AS k, unnest(profile) AS word FROM profiles),
df AS (SELECT area, word, count(*) AS n FROM words GROUP BY ALL),
stats AS (SELECT area, count(*) AS n FROM profiles GROUP BY area),
w AS (SELECT words.area, k, words.word, log10(stats.n / df.n) AS idf
      FROM words JOIN df USING (area, word) JOIN stats USING (area)),
norms AS (SELECT area, k, sqrt(sum(idf * idf)) AS norm FROM w GROUP BY ALL),
dots AS (SELECT x.area, x.k AS a, y.k AS b, sum(x.idf * y.idf) AS dot
         FROM w x JOIN w y ON x.area = y.area AND x.word = y.word AND x.k < y.k GROUP BY ALL)
SELECT dots.area, a, b, dot / (na.norm * nb.norm) AS sim
FROM dots JOIN norms na ON na.area = dots.area AND na.k = a JOIN norms nb ON nb.area = dots.area AND nb.k = b
WHERE na.norm > 0 AND nb.norm > 0 AND dot / (na.norm * nb.norm) >= 0.5 - 1e-9
""")
