"""License spans against a word-by-word search, and notices with changed words. All texts are made up for the test."""

from __future__ import annotations

import re

from firmlink.llm.licenses import PHRASES, Template, license_spans

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def cut(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def plain_phrases(text):
    have = cut(text)
    found = []
    for t in PHRASES:
        want = cut(t.text)
        found += [(i, t.label) for i in range(len(have)) if have[i : i + len(want)] == want]
    return len(have), sorted(found)


def test_phrases_equal_a_plain_search(frame, prose):
    texts = [
        None,
        "",
        "cc by",
        "CC-BY-NC",
        "cc by nc cc by nc by nc",
        "Released under the MIT License.\nReleased under the MIT license",
        "under the mit. license under the mit",
        "Apache License, Version 2.0 and the apache license version 20",
        "Éclair under the MIT License " + prose(1, 30_000) + " cc by nc",
        "cc by nc " * 3000,
    ]
    docs = frame([(i % 8, t) for i, t in enumerate(texts)] + [(None, "x cc by nc"), (3, "CC-BY-NC")])
    rows = license_spans(docs, carry=("doc_id", "text")).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        phrases = sorted((s["start"], s["label"]) for s in r["spans"] if s["phrase"])
        assert (r["n_words"], phrases) == plain_phrases(r["carried"]["text"])


def test_notices_may_have_changed_missing_and_added_words(frame):
    notice = Template("gpl-3", "licensed under the gnu general public license version 3")
    texts = {
        "whole": "a b licensed under the GNU General Public License, version 3 c",
        "changed": "a b licensed under the GNU General Public Licence, version 3 c",
        "missing": "a licensed under the GNU General Public License 3",
        "added": "licensed only under the GNU General Public License, version 3",
        "other": "licensed under the terms of the general public",
        "common": "all is licensed under the sun",
    }
    docs = frame([(1, t) for t in texts.values()])
    rows = license_spans(docs, [notice], carry=("text",)).collect()
    found = {r["carried"]["text"]: [s["label"] for s in r["spans"]] for r in rows}
    assert {k: found[t] for k, t in texts.items()} == {
        "whole": ["gpl-3"],
        "changed": ["gpl-3"],
        "missing": ["gpl-3"],
        "added": ["gpl-3"],
        "other": [],
        "common": [],
    }


def test_empty_table(frame):
    assert license_spans(frame([])).count() == 0
