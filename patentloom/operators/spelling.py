"""An exact self-join on edit distance one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.operators.frames import union_by_name
from patentloom.operators.joins import skew_join
from patentloom.sources.scratch import materialize


def find_one_edit_pairs(entries: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """Find all pairs of strings that differ by one inserted, deleted or substituted code point.

    Both `text_col` and its short id `id_col` must be unique. The result has both columns twice,
    with the suffix `_a` for the string that sorts first and `_b` for the other.

    Each string is indexed by the hashes of its single-deletion variants. Two strings differ by a
    substitution if they match after a deletion at the same position, and by an insertion if one is
    a variant of the other. Strings that are merely similar, such as those with a common prefix, are
    never compared, so the cost scales only with the input size and the number of true matches.
    """
    entries = materialize(entries.select(text_col, id_col))
    text, position = F.col(text_col), F.col("place")
    variant = F.concat(F.left(text, position - 1), F.substr(text, position + 1))
    variants = (
        entries.where(text != "")
        .withColumn("place", F.explode(F.sequence(F.lit(1), F.length(text))))
        .select(
            F.col(id_col).alias("one"), "place", F.xxhash64(variant).alias("variant")
        )
    )
    originals = entries.select(
        F.col(id_col).alias("other"), F.xxhash64(text).alias("variant")
    )
    # Strings with the same join key differ in one character, so alphabet size bounds the fan-out.
    substitutions = variants.join(
        variants.withColumnRenamed("one", "other"), ["variant", "place"]
    )
    insertions = variants.join(originals, "variant")
    candidates = union_by_name(
        [substitutions.where(F.col("one") < F.col("other")), insertions]
    )

    pairs = candidates.select("one", "other").distinct()
    for side in ("one", "other"):
        lookup = entries.select(id_col, F.struct(text_col, id_col)).toDF(
            side, f"{side}_entry"
        )
        pairs = skew_join(pairs, lookup, side)
    a = F.least("one_entry", "other_entry")
    b = F.greatest("one_entry", "other_entry")
    return pairs.where(F.levenshtein(a[text_col], b[text_col], 1) == 1).select(
        a[text_col].alias(f"{text_col}_a"),
        b[text_col].alias(f"{text_col}_b"),
        a[id_col].alias(f"{id_col}_a"),
        b[id_col].alias(f"{id_col}_b"),
    )
