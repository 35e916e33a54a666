"""URL filtering with allow/block rules, falling back to a trained model when no rule matches.

The model is a logistic regression on hashed character n-grams of host and path. Classification
runs in a single pass inside the JVM, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from creaseline.sources.files import remove_at_exit
from creaseline.sources.scratch import (
    generate_unique_name,
    materialize,
    get_checkpoint_dir,
)

NGRAM_LENGTHS = (3, 4, 5)
NUM_FEATURES = 2**16

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Rule:
    """Blocks or allows the paths that start with `path` on `host` and all its subdomains."""

    host: str
    path: str
    blocks: bool

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def _parse_urls(df: DataFrame) -> DataFrame:
    """Extract `host` and `path` from `url`, keeping the input columns in a `row` struct."""
    url = coalesce("url", lit(""))
    host = translate(
        regexp_extract(url, _HOST_AND_PATH, 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )
    path = regexp_extract(url, _HOST_AND_PATH, 2)
    return df.select(struct("*").alias("row"), host.alias("host"), path.alias("path"))


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the longest matching rule as a (`name`, `blocks`) struct. Block rules win ties."""
    rule_schema = "struct<name: string, blocks: boolean>"
    match_exprs = [
        when(
            rule.fits(col("host"), col("path")),
            struct(lit(rule.name), lit(rule.blocks)).cast(rule_schema),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), not rule.blocks, rule.name)
        )
    ]
    return coalesce(*match_exprs, lit(None).cast(rule_schema))


def _with_features(parsed: DataFrame) -> DataFrame:
    def extract_ngrams(col_name: str, length: int) -> Column:
        padded = concat(lit("^"), col_name, lit("$"))
        ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{length}}}))"), 1)
        return transform(ngrams, lambda ngram: concat(lit(col_name[0]), ngram))

    ngram_cols = [
        extract_ngrams(name, length)
        for name in ("host", "path")
        for length in NGRAM_LENGTHS
    ]
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(parsed.withColumn("grams", concat(*ngram_cols)))


@dataclass(frozen=True)
class UrlModel:
    """A fitted logistic regression, or a constant `blocked_share` for single-class training data."""

    regression: LogisticRegressionModel | None
    blocked_share: float

    def score(self, parsed: DataFrame) -> DataFrame:
        """Add `block_probability` to rows with a `host` and a `path`."""
        if self.regression is None:
            return parsed.withColumn("block_probability", lit(self.blocked_share))
        scored = self.regression.transform(_with_features(parsed))
        return scored.withColumn("block_probability", vector_to_array("probability")[1])


def train_url_model(
    examples: DataFrame,
    max_examples: int = 10_000,
    reg_param: float = 0.001,
    max_iter: int = 20,
) -> UrlModel:
    """Train on `url` and a boolean `blocked` label, sampling at most `max_examples` rows by hash.

    Rows with a null in either column are ignored. Without examples the model allows everything.
    """
    valid_examples = examples.select("url", "blocked").dropna()
    sample = materialize(
        valid_examples.orderBy(xxhash64("url"), "url", "blocked").limit(max_examples)
    )
    blocked_share = sample.agg(avg(col("blocked").cast("double"))).first()[0] or 0.0
    if blocked_share in (0.0, 1.0):
        return UrlModel(None, blocked_share)
    labelled = _parse_urls(sample).withColumn(
        "label", col("row.blocked").cast("double")
    )
    regression = LogisticRegression(
        regParam=reg_param, maxIter=max_iter, standardization=False
    )
    # Save and reload to drop the training summary, which references the session and may not serialize.
    model_path = f"{get_checkpoint_dir(examples.sparkSession)}/{generate_unique_name()}"
    regression.fit(_with_features(labelled)).save(model_path)
    remove_at_exit(examples.sparkSession, model_path)
    return UrlModel(LogisticRegressionModel.load(model_path), blocked_share)


def label_by_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Label the URLs that match a rule, as training data for a model that generalizes the rules."""
    parsed = _parse_urls(pages.select("url"))
    return parsed.select(
        "row.url", _longest_matching_rule(rules)["blocks"].alias("blocked")
    ).dropna()


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Classify each row's `url`, adding `host`, `path`, `rule`, `verdict` and `block_probability`.

    The verdict (`allow` or `block`) comes from the longest matching rule. If none matches, it is
    `block` when the probability exceeds `threshold`. The host follows the first `://` and is
    lowercased. A null URL, or one without `://`, has an empty host and path and falls back to the
    model. Duplicate rows are preserved, and input columns with the added names are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict", "block_probability")
    scored = model.score(_parse_urls(pages)).withColumn(
        "best", _longest_matching_rule(rules)
    )
    is_blocked = coalesce("best.blocks", col("block_probability") > threshold)
    verdict = when(is_blocked, "block").otherwise("allow").alias("verdict")
    rule = col("best.name").alias("rule")
    return scored.select("row.*", "host", "path", rule, verdict, "block_probability")
