"""Constraint audits and row validation: nulls, lengths and keys, counted in one pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namefold.functions import text


def _stack(values: list[tuple[str, str, Column]], names: tuple[str, str]) -> list[Column]:
    return [F.struct(F.lit(a).alias(names[0]), F.lit(b).alias(names[1]), v.cast("bigint").alias("violations"))
            for a, b, v in values]


def constraint_audit(df: DataFrame, not_null: list[str], max_length: dict[str, int],
                     unique: list[str] | None = None) -> DataFrame:
    """One row per rule: (rule, columns, violations); every rule is present, zeros included.

    Uniqueness is ``rows - distinct keys``. With a key, the table is grouped
    by it once (partial aggregation first) and every other rule is counted
    in the same pass; the global totals are one more tiny aggregation."""
    checks = [("not_null", c, F.col(c).isNull()) for c in not_null]
    checks += [("max_length", c, F.length(c) > n) for c, n in max_length.items()]
    if unique:
        key = list(unique)
        aggs = [F.count(F.lit(1)).alias("_n")]
        totals = []
        for i, (rule, c, cond) in enumerate(checks):
            if c in key:
                totals.append((rule, c, F.sum(F.when(cond, F.col("_n")).otherwise(0))))
            else:
                aggs.append(F.count_if(cond).alias(f"_c{i}"))
                totals.append((rule, c, F.sum(f"_c{i}")))
        totals.append(("unique", ",".join(key), F.sum(F.col("_n") - 1)))
        grouped = df.groupBy(*key).agg(*aggs)
        one = grouped.agg(*[F.coalesce(v, F.lit(0)).alias(f"_t{i}") for i, (_, _, v) in enumerate(totals)])
    else:
        totals = [(rule, c, F.count_if(cond)) for rule, c, cond in checks]
        one = df.agg(*[F.coalesce(v, F.lit(0)).alias(f"_t{i}") for i, (_, _, v) in enumerate(totals)])
    rows = _stack([(r, c, F.col(f"_t{i}")) for i, (r, c, _) in enumerate(totals)], ("rule", "columns"))
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def corpus_audit(corpus: DataFrame) -> DataFrame:
    """Load rules of the counted corpus: no nulls, area <= 6 and name <= 48 characters, unique (area, name)."""
    return constraint_audit(corpus, ["area", "name", "occurrences"], {"area": 6, "name": 48}, ["area", "name"])


def register_audit(register: DataFrame) -> DataFrame:
    """Rules of the register: no nulls, area <= 6, name <= 48 and code <= 5 characters, unique code."""
    return constraint_audit(register, ["area", "name", "code"], {"area": 6, "name": 48, "code": 5}, ["code"])


def lexicon_audit(lexicon: DataFrame, label: str, max_length: int = 48) -> DataFrame:
    """(lexicon, rule, violations) for a one-column word list."""
    audit = constraint_audit(lexicon, ["word"], {"word": max_length}, ["word"])
    return audit.select(F.lit(label).alias("lexicon"), "rule", "violations")


def _part_ok(c: str) -> Column:
    trimmed = F.regexp_replace(text.delete_quotes(c), "^ +| +$", "")
    return F.coalesce(trimmed.rlike(r"^[0-9]{1,2}\z"), F.lit(False))


def validation_reasons(raw: DataFrame, province: str = "province", canton: str = "canton",
                       parish: str = "parish", name: str = "school_name") -> DataFrame:
    """Every raw survey row with its area, cleaned name and the array of broken rules.

    ``missing_name``: no name, or one without a letter or digit; ``bad_area``:
    the code is not six characters or a part is not one or two digits;
    ``long_name``: over 48 characters."""
    area = text.area_code(province, canton, parish)
    clean = text.clean_survey_name(name)
    rows = raw.select("*", area.alias("area"), clean.alias("name"))
    missing = F.col("name").isNull() | ~text.has_letter_or_digit("name")
    bad_area = (F.length("area") != 6) | ~(_part_ok(province) & _part_ok(canton) & _part_ok(parish))
    long_name = F.coalesce(F.length("name") > 48, F.lit(False))
    reasons = F.filter(F.array(
        F.when(missing, F.lit("missing_name")),
        F.when(bad_area, F.lit("bad_area")),
        F.when(long_name, F.lit("long_name")),
    ), lambda r: r.isNotNull())
    return rows.withColumn("reasons", reasons)


REASONS = ("missing_name", "bad_area", "long_name")


def validation_summary(flagged: DataFrame) -> DataFrame:
    """(reason, rows) for every rule, zeros included."""
    one = flagged.agg(*[F.count_if(F.array_contains("reasons", r)).alias(r) for r in REASONS])
    rows = [F.struct(F.lit(r).alias("reason"), F.col(r).cast("bigint").alias("rows")) for r in REASONS]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def area_code_census(raw: DataFrame, neighbors: DataFrame, province: str = "province",
                     canton: str = "canton", parish: str = "parish") -> DataFrame:
    """Raw rows per derived area code, with well_formed (six characters) and known
    (listed in the adjacency table)."""
    counts = (raw.select(text.area_code(province, canton, parish).alias("area"))
              .groupBy("area").agg(F.count(F.lit(1)).alias("responses")))
    codes = (neighbors.select(F.col("area").alias("code"))
             .unionByName(neighbors.select(F.col("neighbor").alias("code")))
             .distinct().withColumn("known", F.lit(True)))
    return (counts.join(codes, counts["area"] == codes["code"], "left")
            .select("area", "responses", (F.length("area") == 6).alias("well_formed"),
                    F.coalesce(F.col("known"), F.lit(False)).alias("known")))


def repeated_rows(raw: DataFrame, file_column: str = "source_file") -> DataFrame:
    """(source_file, rows, repeated_rows): per extract file, its rows and how many
    of them repeat an identical row of the same file (every column equal).

    Identical rows are grouped with partial aggregation, so a heavily repeated
    row collapses map-side before the shuffle."""
    identical = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (identical.groupBy(file_column)
            .agg(F.sum("_n").cast("bigint").alias("rows"), F.sum(F.col("_n") - 1).cast("bigint").alias("repeated_rows"))
            .withColumnRenamed(file_column, "source_file"))
