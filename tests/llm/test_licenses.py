"""License scans against plain searches on small texts."""

import re

from retention.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
MIT, APACHE = licenses.NOTICES[0][1], licenses.NOTICES[3][1]


def plain_words(value):
    return WORD.findall((value or "").translate({c: c + 32 for c in range(65, 91)}))


def test_scan(spark):
    values = {
        None: [], "": [], "!": [], "mit": [], "Mit\nLICENSE, mit license": ["mit", "mit"], "the mit-license of a general public license": ["mit", "gpl"],
        "GNU Lesser General Public License": ["lgpl", "gpl"], "Licensed under CC BY-NC 4.0.": ["cc-by-nc"], "mit a license": [],
        "# " + MIT.replace(" ", "\n# ") + ".": ["mit"], "x " * 500 + MIT.replace("copyright", "(c) Ann Other"): ["mit"],
        APACHE + " " + MIT: ["apache", "mit"], MIT.replace("deal in", "look at"): [], MIT[200:]: [], "éa license " * 2000 + "apache license": ["apache"],
    }
    docs = spark.createDataFrame([(i, v, 0.5) for i, v in enumerate(values)], "doc_id long, text string, n_words double")
    rows = licenses.find_licenses(docs).orderBy("doc_id").collect()
    assert [[x.label for x in r.licenses] for r in rows] == list(values.values())
    for r in rows:
        words = plain_words(r.text)
        assert r.n_words == len(words)
        named = [(i, label) for i in range(len(words)) for name, label in licenses.NAMES if words[i : i + len(name.split())] == name.split()]
        assert named == [(x.word, x.label) for x in r.licenses if x.template < len(licenses.NAMES)]
        assert all(0 < x.score <= 1 for x in r.licenses)
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def test_document_report(spark, tmp_path):
    docs = spark.createDataFrame([(1, "Apache License or MIT license; CC0 1.0"), (2, None)], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    one, none = licenses.document_licenses(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert tuple(one) == (1, 8, 2, 0, 3, "apache,mit", "apache,cc0,mit", 1.0)
    assert tuple(none) == (2, 0, 0, None, None, "", "", 0.0)
