"""Language identification on texts that it has not seen."""

from __future__ import annotations

import random

from estatelens.llm.language_id import fit_filters, identify_languages

SYLLABLES = {"north": "ka lo mi ter sun", "south": "re va pu don il", "east": "chi zo ber ang öst"}


def make(language, seed, words):
    draw = random.Random(f"{language}{seed}")
    return " ".join("".join(draw.choices(SYLLABLES[language].split(), k=draw.randint(1, 3))) for _ in range(words))


def test_held_out_texts(spark, documents, no_documents):
    labelled = spark.createDataFrame([(make(x, k, 50), x) for x in SYLLABLES for k in range(60)], "text string, lang string")
    filters = fit_filters(labelled.union(labelled.limit(1).selectExpr("null", "lang")))
    new = spark.createDataFrame([(make(x, 1000 + k, 8), x, 1) for x in SYLLABLES for k in range(100)], "text string, lang string, n int")
    found = identify_languages(new, filters).collect()
    assert sum(x.lang == x.lang_pred for x in found) >= 0.98 * len(found)
    assert all(0 <= x.score <= 1 for x in found)
    odd = {x.doc_id: x.lang_pred for x in identify_languages(documents, filters).collect()}
    assert all(odd[k] == "und" for k in (4, 5, 6, 34)) and odd[7] in SYLLABLES
    assert identify_languages(no_documents, filters).count() == 0
    untaught = identify_languages(documents, fit_filters(labelled.limit(0))).select("lang_pred", "score").distinct().collect()
    assert [tuple(x) for x in untaught] == [("und", 0.0)]
