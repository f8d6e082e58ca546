import math

import pytest

from tarnhouse.llm.licence_templates import (
    NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    WORD_PATTERN,
    Template,
)
from tarnhouse.llm.licences import scan_licences
from tests.llm.support import (
    make_corpus,
    make_edge_case_rows,
    make_prose,
    tokenize_words,
)
from tests.support.checks import to_multiset, rows

TEXTS = [
    "MIT license",
    "the mit-LICENSE, the MIT License and the Apache\nLicense",
    "mit dem license; submit license; mit licenses; général public license; MİT license",
    "Licensed under the Apache License, Version 2.0.",
    "Apache License 2.0",
    "CC BY-NC 4.0",
    "Redistribution and use in source and binary forms, with or without changes, are permitted provided that",
    "Redistribution and use in source and object forms, with or without modification, are permitted provided that",
    "All rights",
]
INPUT_ROWS = [
    *enumerate(TEXTS),
    *(
        (100 + n, f"{make_prose(n, n)} {template.wording} {make_prose(n, 5)}")
        for n, template in enumerate(NOTICE_TEMPLATES)
    ),
    (None, TEXTS[0]),
    (1, TEXTS[1]),
    (200, f"{make_prose(0, 20_000)} General Public License " * 2),
    *make_edge_case_rows(),
]


@pytest.fixture(scope="module")
def scanned(spark):
    return scan_licences(make_corpus(spark, INPUT_ROWS)).collect()


def test_scan_licences_matches_brute_force_search(scanned):
    tokenized_docs = [tokenize_words(text, WORD_PATTERN) for _, text in INPUT_ROWS]
    vocabularies = list(map(set, tokenized_docs))

    def idf(word):
        return 1 + math.log(
            (1 + len(tokenized_docs))
            / (1 + sum(word in vocabulary for vocabulary in vocabularies))
        )

    def find_matches(words):
        word_by_pos = dict(enumerate(words))
        for template in NAME_TEMPLATES + NOTICE_TEMPLATES:
            template_words = template.words()
            required_words = [
                (offset, word)
                for offset, (word, phrase) in enumerate(template_words)
                if phrase is not None
            ]
            for start in (
                pos - required_words[0][0]
                for pos, word in word_by_pos.items()
                if word == required_words[0][1]
            ):
                if all(
                    word_by_pos.get(start + offset) == word
                    for offset, word in required_words
                ):
                    matched_idf = sum(
                        idf(word)
                        for offset, (word, _) in enumerate(template_words)
                        if word_by_pos.get(start + offset) == word
                    )
                    if (
                        score := matched_idf
                        / sum(idf(word) for word, _ in template_words)
                    ) >= 0.5:
                        yield start + required_words[0][0], template.label, score

    assert to_multiset(scanned) == to_multiset(
        (n, len(words), sorted(find_matches(words)))
        for (n, _), words in zip(INPUT_ROWS, tokenized_docs)
    )


def test_scan_licences_finds_expected_matches(scanned):
    matches = {
        row.doc_id: [
            (match.start, match.label, match.score == 1) for match in row.matches
        ]
        for row in scanned
    }

    assert matches[1] == [(1, "mit", True), (4, "mit", True), (8, "apache", True)]
    assert matches[3] == [(3, "apache", True), (3, "apache-2.0", True)]
    assert matches[4] == [(0, "apache", True)]
    assert matches[5] == [(0, "cc-by-nc-4.0", False)]
    assert matches[6] == [(0, "bsd", False)]
    assert matches[200] == [(20_000, "gpl", True), (40_003, "gpl", True)]
    assert matches[2] == matches[7] == matches[8] == matches[9000] == []


def test_scan_licences_handles_empty_input(spark):
    assert rows(scan_licences(make_corpus(spark, []))) == []


def test_template_requires_key_phrase():
    with pytest.raises(ValueError, match="no key phrase"):
        Template("vague", "some licence")
