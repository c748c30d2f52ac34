"""Find and redact personal data: e-mail and IP addresses, card and phone numbers.

Plain patterns with a validity check give the certain spans. Wider patterns
propose more: numbers without a country code, addresses spelled with "at" and
"dot", groups of digits. Gradient-boosted trees score each proposal by its
format and its surroundings. They are fitted on the documents themselves: certain
spans rewritten in formats that the plain patterns miss are personal data. Numbers
that a check rules out, such as dates and failed check digits, are not, and neither
are the quantities, amounts and codes that take the place of certain spans for the
fit. Proposals that neither is known of are left out. A proposal is taken if no check
rules it out and its score passes the threshold of its kind, which held-out examples
have shown to be precise.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.text_arrays import text_slices
from estatelens.session import checkpoint_dir

KINDS = ("email", "ip", "card", "phone")
# The optional tail lets a search pass over a long run in one step instead of trying every start in it.
CERTAIN = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9]+((?:\.[0-9]+){3})?"),
    "card": re.compile(r"[0-9]((?:[\x20-]?[0-9])+)?"),
    "phone": re.compile(r"\+[0-9]([\x20().0-9-]+[0-9])"),
}
WIDE = {
    "email": re.compile(r"\b[\w.%+-]{1,64} ?(?:@|\(at\)|\[at\]) ?[\w-]{1,63}(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]{1,63}){1,8}", re.I),
    "ip": re.compile(r"(?<![\w.])[0-9]{1,5}(?:[.:][0-9]{1,5}){3,4}(?![\w.])"),
    "card": re.compile(r"(?<![\w.+-])[0-9](?:[ .-]?[0-9]){11,21}(?![\w.-])"),
    "phone": re.compile(r"(?<!\w)(?:\+|00)?\(?[0-9]{2,5}\)?(?:[ ./-]{1,2}\(?[0-9]{2,8}\)?){1,5}(?!\w)"),
}
FEATURES = (
    "email", "ip", "card", "phone", "length", "digits", "groups", "longest_group", "largest_part", "checksum",
    "plus", "brackets", "letters", "word_before", "word_after", "digit_share_near", "line_start",
    "round_groups", "equal_groups", "spaces", "cue_before", "unit_after", "code_before",
    "leading_zero",
)
# Words and signs near a number that tell what it is.
CUE = re.compile(r"\b(?:call|phone|tel|telephone|mobile|cell|fax|contact|dial|sms|card|visa|mastercard|credit)\b", re.I)
UNIT = re.compile(r"\s?(?:%|[€$£¥°]|(?:kg|g|mg|t|km|m|cm|mm|mi|ft|l|ml|kwh|mw|w|eur|usd|gbp|units?|pieces?|pcs|items?|people|rows?|tons?|tonnes?|metres?|meters?|grams?|kilograms?|litres?|dollars?|euros?|points?)\b)", re.I)
CODE = re.compile(r"(?:\b(?:no|nr|item|order|part|ref|code|id|isbn|sku|lot|serial|section|figures?|values?|total|sum|weigh\w*|cost\w*|measured?)\b|[#€$£¥=])\W*$", re.I)
NAMED = {"card": "card ", "phone": "phone "}
DATE = re.compile(
    r"(?:(?:1[5-9]|20)[0-9]{2}([./-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([./-])[0-9]{1,2}\2(?:1[5-9]|20)[0-9]{2})(?: [0-9]{1,2})?"
    r"|(?:1[5-9]|20)[0-9]{2} ?[-/] ?(?:1[5-9]|20)[0-9]{2}"
)
# Proposals that the trees are fitted on at most, and the share of them held out for the threshold.
FIT_PROPOSALS = 20_000
HELD_OUT = 0.3
# Examples of each label that a certain span gives.
VARIANTS = 8
PRECISION = 0.98
NEAR = 24


def passes_luhn(digits: str) -> bool:
    """Whether the last digit of a card number is the right check digit."""
    values = [int(x) for x in reversed(digits)]
    return sum(values[::2] + [sum(divmod(2 * x, 10)) for x in values[1::2]]) % 10 == 0


def is_valid(kind: str, found: str) -> bool:
    """The check that a span of a certain pattern must pass."""
    if kind == "email":
        return True
    if kind == "ip":
        return all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in found.split("."))
    digits = re.sub("[^0-9]", "", found)
    return 9 <= len(digits) <= 15 if kind == "phone" else 13 <= len(digits) <= 19 and passes_luhn(digits)


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of every valid span of the plain patterns, leftmost first and apart for each kind."""
    numbers = re.search("[0-9]", text) is not None
    worth = {"email": "@" in text, "ip": numbers and "." in text, "card": numbers, "phone": numbers and "+" in text}
    return [
        (k, *match.span())
        for k, kind in enumerate(KINDS)
        if worth[kind]
        for match in CERTAIN[kind].finditer(text)
        if match[1] and is_valid(kind, match[0])
    ]


def proposals(text: str, certain: list[tuple[int, int, int]]) -> list[tuple[int, int, int, bool, list[float]]]:
    """Kind, start, end, whether it covers a certain span of its kind, and features of every wide match."""
    if not re.search(r"[0-9@]|[(\[]at[)\]]", text, re.I):
        return []
    found = []
    for k, kind in enumerate(KINDS):
        for match in WIDE[kind].finditer(text):
            start, end = match.span()
            inside = match[0]
            before, after = text[max(0, start - NEAR) : start], text[end : end + NEAR]
            groups = re.findall("[0-9]+", inside)
            digits = "".join(groups)
            near = before + after
            values = [float(k == x) for x in range(4)] + [
                len(inside),
                len(digits),
                len(groups),
                max(map(len, groups), default=0),
                max((int(x[:6]) for x in groups), default=0),
                float(passes_luhn(digits)) if digits else 0.0,
                float("+" in inside),
                float("(" in inside),
                sum(map(str.isalpha, inside)),
                float(before[-1:].isspace() and before[-2:-1].isalpha()),
                float(after[:1].isspace() and after[1:2].isalpha()),
                sum(map(str.isdigit, near)) / max(1, len(near)),
                float(not before or "\n" in before[-3:]),
                sum(x.endswith("0") for x in groups) / max(1, len(groups)),
                float(len(groups) > 1 and len({len(x) for x in groups}) == 1),
                inside.count(" "),
                float(CUE.search(before) is not None),
                float(UNIT.match(after) is not None),
                float(CODE.search(before) is not None),
                float(inside.startswith("0")),
            ]
            covers = any(x == k and a < end and start < b for x, a, b in certain)
            found.append((k, start, end, covers, values))
    return found


def rewritten(kind: str, found: str, variant: int = 0) -> str:
    """A certain span in a format that the plain patterns miss; which one depends on the span and the variant."""
    draw = zlib.crc32(found.encode(), variant)
    if kind == "email":
        name, _, host = found.partition("@")
        return name + ("(at)", " (at) ", "[at]", " [at] ")[draw % 4] + host.replace(".", (".", "(dot)", " (dot) ", " [dot] ")[draw // 4 % 4])
    digits = re.sub("[^0-9]", "", found)
    if kind == "card":
        return ".".join(re.findall("[0-9]{1,4}", digits))
    code = re.match(r"\+([0-9]{1,3})[^0-9]", found)
    own = digits[len(code[1]) if code else 2 :]
    area = (own[:3], f"({own[:3]})", f"0{own[:3]}", f"00{digits[: -len(own)]} {own[:3]}")[draw % 4]
    gap = " -./"[draw // 4 % 4]
    return gap.join([area, *([own[3:6], own[6:]] if len(own) > 7 else [own[3:]])])


def decoy(found: str, variant: int = 0) -> str:
    """Quantities, an amount or a code with digits of a certain number, in place of it; the variant tells which."""
    draw, digits = zlib.crc32(found.encode(), ~variant & 0xFFFFFFFF), 2 * re.sub("[^0-9]", "", found)
    cuts = np.cumsum([0, *(2 + draw // 3**k % 3 for k in range(2 + draw % 4))]).tolist()
    parts = [x.lstrip("0") + "1" for x in (digits[a : b - 1] for a, b in zip(cuts, cuts[1:])) if x]
    if draw // 8 % 2:
        parts = [x[:-1] + "0" for x in parts]  # quantities are often round
    numbers = " -/."[draw // 16 % 4].join(parts)
    before, after = (("", " kg"), ("", " EUR"), ("order ", ""), ("part ", ""), ("", ""), ("", ""), ("", ""), ("", ""))[draw // 64 % 8]
    return before + numbers + after


def ruled_out(kind: str, found: str) -> bool:
    """Whether a proposal is known not to be personal data of its kind."""
    if kind == "email":
        return found[-1].isdigit()  # no top-level domain ends in a digit
    if kind == "ip":
        return any(int(x) > 255 for x in re.findall("[0-9]+", found)[:4])
    digits = re.sub("[^0-9]", "", found)
    if kind == "card":
        return not (13 <= len(digits) <= 19 and passes_luhn(digits))
    return not 7 <= len(digits) <= 15 or DATE.fullmatch(found) is not None


def examples(text: str) -> list[tuple[float, list[float]]]:
    """Label and features of all proposals with a known answer: rewritten certain spans, and numbers ruled out."""
    certain = certain_spans(text)
    found = [
        (0.0, values)
        for k, start, end, covers, values in proposals(text, certain)
        if not covers and ruled_out(KINDS[k], text[start:end]) and not any(start < b and a < end for _, a, b in certain)
    ]
    for k, start, end in certain:
        own, before, after = text[start:end], text[max(0, start - 2 * NEAR) : start], text[end : end + 2 * NEAR]
        # IP addresses have no other usual format.
        made = [] if KINDS[k] == "ip" else [(1.0, v, rewritten(KINDS[k], own, v)) for v in range(VARIANTS)]
        if KINDS[k] in NAMED:
            made += [(0.0, v, decoy(own, v)) for v in range(VARIANTS)]
        for label, variant, new in made:
            # A word such as "call" often names a number, and never a quantity.
            named = label and KINDS[k] in NAMED and variant % 2
            lead = before + NAMED[KINDS[k]] if named else before if label else CUE.sub("", before)
            near, low, high = lead + new + after, len(lead), len(lead) + len(new)
            found += [
                (label, values)
                for x, a, b, covers, values in proposals(near, certain_spans(near))
                if (x == k or not label) and a < high and low < b and not covers
            ]
    return found


@dataclass
class BoostedTrees:
    """Boosted regression trees as plain arrays, one row of ``nodes`` for each node.

    A node holds feature (-1: leaf), threshold, left child, right child and value.
    """

    roots: list[int]
    weights: list[float]
    nodes: list[tuple[int, float, int, int, float]]
    thresholds: tuple[float, ...]

    def score(self, values: list[float]) -> float:
        """Weighted sum over the trees; above zero means personal data is more likely than not."""
        total = 0.0
        for root, weight in zip(self.roots, self.weights, strict=True):
            feature, cut, left, right, value = self.nodes[root]
            while feature >= 0:
                feature, cut, left, right, value = self.nodes[left if values[feature] <= cut else right]
            total += weight * value
        return total


def read_trees(model: object, thresholds: tuple[float, ...]) -> BoostedTrees:
    """Copy a fitted Spark model into plain arrays that tasks can carry."""
    trees = BoostedTrees([], list(model.treeWeights), [], thresholds)

    def add(node: object) -> int:
        at = len(trees.nodes)
        trees.nodes.append((-1, 0.0, -1, -1, node.prediction()))
        if node.subtreeDepth() > 0:
            split = node.split()
            left, right = add(node.leftChild()), add(node.rightChild())
            trees.nodes[at] = (split.featureIndex(), split.threshold(), left, right, node.prediction())
        return at

    trees.roots = [add(tree._java_obj.rootNode()) for tree in model.trees]
    return trees


def fit_trees(spark: SparkSession, docs: DataFrame, most: int = FIT_PROPOSALS) -> BoostedTrees | None:
    """Fit the trees on at most ``most`` examples from ``docs``, drawn by a hash of the example.

    Returns None, so that only certain spans count, if there are no examples of
    both labels or no threshold reaches the precision.
    """
    checkpoint_dir(spark)

    def propose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = (x or "" for x in batch.column("text").to_pylist())
            rows = [row for x in texts for row in examples(x)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in rows], pa.float64()), pa.array([x[1] for x in rows], pa.list_(pa.float64()))],
                ["label", "values"],
            )

    drawn = (
        docs.select(F.col("text").cast("string").alias("text"))
        .mapInArrow(propose, "label double, values array<double>")
        .orderBy(F.xxhash64("values", F.lit(1)), "label")
        .limit(most)
        .select("label", array_to_vector("values").alias("features"), (F.rand(seed=5) < HELD_OUT).alias("held_out"))
        .checkpoint()
    )
    counts = {(x["held_out"], x["label"]) for x in drawn.groupBy("held_out", "label").count().collect()}
    if len(counts) < 4:
        return None
    model = GBTClassifier(maxIter=12, maxDepth=4, seed=3).fit(drawn.where("not held_out"))
    kind = F.array_position(F.slice(vector_to_array("features"), 1, len(KINDS)), 1.0) - 1
    scored = model.transform(drawn.where("held_out")).select(kind.alias("kind"), "label", vector_to_array("rawPrediction")[1].alias("score")).toPandas()
    thresholds = tuple(precise_threshold(scored[scored.kind == k]) for k in range(len(KINDS)))
    return read_trees(model, thresholds) if min(thresholds) < np.inf else None


def precise_threshold(scored: pd.DataFrame) -> float:
    """The lowest score from which on the examples are precise; infinite if there is none.

    Where all examples are precise, every score that makes personal data more likely than not will do.
    """
    scored = scored.sort_values("score", ascending=False)
    precise = (scored.label.cumsum() / np.arange(1, len(scored) + 1))[~scored.score.duplicated(keep="last")] >= PRECISION
    if not precise.any():
        return np.inf
    lowest = float(scored.score[precise[precise].index[-1]])
    return min(lowest, 0.0) if precise.iloc[-1] else lowest


def personal_spans(text: str, trees: BoostedTrees | None) -> list[tuple[int, int, int, bool]]:
    """Kind, start, end and certainty of all personal data in a text, by kind and start.

    Proposals are added by falling score, where they touch no span found before.
    """
    certain = certain_spans(text)
    found = [(*x, True) for x in certain]
    if trees:
        scored = [
            (-trees.score(values), k, start, end)
            for k, start, end, covers, values in proposals(text, certain)
            if not covers and trees.thresholds[k] < np.inf and not ruled_out(KINDS[k], text[start:end])
        ]
        for score, k, start, end in sorted(scored):
            if -score >= trees.thresholds[k] and not any(start < b and a < end for _, a, b, _ in found):
                found.append((k, start, end, False))
    return sorted(found)


def find_personal_data(docs: DataFrame, trees: BoostedTrees | None) -> DataFrame:
    """Spans of personal data in every text.

    Returns ``doc_id`` and ``spans``, an array of ``kind, start, end, certain`` by
    kind and start; positions count characters and ``end`` is the first one after
    the span. Null and empty texts have no spans. Other columns are ignored.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("certain", pa.bool_())])

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            spans = [
                [{"kind": KINDS[k], "start": a, "end": b, "certain": sure} for k, a, b, sure in personal_spans(x or "", trees)]
                for x in batch.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        find, f"doc_id {kind}, spans array<struct<kind: string, start: int, end: int, certain: boolean>>"
    )


def redact_personal_data(docs: DataFrame, trees: BoostedTrees | None) -> DataFrame:
    """Replace personal data in ``text`` by its kind, such as ``[EMAIL]``; spans that overlap become one.

    All columns and rows stay; a null text stays null.
    """

    def redact(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = batch.column("text").to_pylist()
            for row, text in enumerate(texts):
                parts, upto = [], 0
                for start, end, kind in sorted((a, b, k) for k, a, b, _ in personal_spans(text or "", trees)):
                    if start >= upto:
                        parts += [text[upto:start], f"[{KINDS[kind].upper()}]"]
                    upto = max(upto, end)
                if parts:
                    texts[row] = "".join([*parts, text[upto:]])
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(texts, pa.string()))

    return docs.mapInArrow(redact, docs.schema)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of the certain spans, and all spans as text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    listed = "array_join(transform({}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"
    counts = [
        F.expr(f"cast(size(filter(certain, x -> x.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in KINDS
    ]
    return (
        find_personal_data(docs, fit_trees(spark, docs))
        .withColumn("certain", F.expr("filter(spans, x -> x.certain)"))
        .select(
            "doc_id",
            *counts,
            F.sha2(F.expr(listed.format("certain")), 256).alias("base_sha256"),
            F.expr(listed.format("spans")).alias("spans"),
        )
    )
