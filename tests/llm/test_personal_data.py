"""All addresses, numbers and names in these tests are synthetic."""

import hashlib
import math
import random
import re

import pytest

from feedweir.llm.personal_data import sanitise
from feedweir.llm.queries import personal_data_spans
from tests.llm.corpus import to_multiset, documents, make_edge_case_rows, generate_text

pytestmark = pytest.mark.usefixtures("without_python")

FRAGMENTS = [
    *"@..-+ ()_aé\U0001f600",
    *"1 25 256 007 1.2.3 b.c 4111 4111111111111111 +49".split(),
]


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_card(value: str) -> bool:
    weighted = (
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        16 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(w, 10)) for w in weighted) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def collect_by_doc_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


def test_rule_spans_match_reference_regex_scan(spark, tmp_path):
    rng = random.Random(6)
    rows = [
        (n, "".join(rng.choices(FRAGMENTS, k=200))) for n in range(400)
    ] + make_edge_case_rows()
    rows += [
        (
            7000,
            "a@b.c_d@e.f 999.1.1.1.1 1.2.3.4.5.6.7.8 4111-1111 1111-1111 +1 (2) 345-678",
        )
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, text in rows:
        spans = [
            [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, text or "")
                if is_valid(m[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        ]
        digest = hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest()
        expected.append((doc_id, *map(len, spans), digest))
    assert all(any(row[column] for row in expected) for column in range(1, 5))
    assert to_multiset(
        personal_data_spans(spark, str(tmp_path)).drop("spans")
    ) == to_multiset(expected)


def test_identifying_terms_are_generalised_or_redacted_in_all_documents(spark):
    rows = [(n, f"the {generate_text(n, 10)}") for n in range(100, 400)]
    rows += [(n, f"Zelda the glassblower, {n}: zelda@example.org") for n in range(8)]
    rows += [(20, "\U0001f600 ask ZELDA, the Glassblower of zeldaville")]
    rows += [(30, "A lone xylophone at 10.0.0.1")] * 5
    taxonomy_rows = [
        ("glassblower", "artisan"),
        ("Zelda", "a glassblower"),
        (None, "x"),
        ("the", None),
    ]
    taxonomy_df = spark.createDataFrame(taxonomy_rows, "term string, broader string")
    result = collect_by_doc_id(sanitise(documents(spark, rows), broader=taxonomy_df))

    assert result[3].sanitised == "[TERM] the artisan, 3: [EMAIL]"
    assert list(map(tuple, result[3].spans)) == [
        ("email", 26, 43),
        ("term", 0, 5),
        ("term", 10, 21),
    ]
    assert result[20].sanitised == "\U0001f600 ask [TERM], the artisan of zeldaville"
    assert result[30].sanitised == "A lone xylophone at [IP]"
    assert all(
        (result[n].spans, result[n].sanitised) == ([], text) for n, text in rows[:300]
    )


def test_identifying_terms_match_reference_pmi_calculation(spark):
    rng = random.Random(7)
    protected_phrases = ["blue pox", "c++ fever"]
    texts = []
    for doc_id in range(400):
        diagnosis = protected_phrases[doc_id % 20] if doc_id % 20 < 2 else "well"
        probabilities = [
            0.9 if diagnosis == protected_phrases[n % 2] else 0.0004 * n**2
            for n in range(24)
        ]
        symptoms = [f"s{n}" for n in range(24) if rng.random() < probabilities[n]]
        texts.append(" ".join([diagnosis, f"n{doc_id}", *symptoms]))
    texts += texts[:1] * 10
    identifying_terms = set()
    for phrase in protected_phrases:
        prior = sum(phrase in text for text in texts) / len(texts)
        for term in (f"s{n}" for n in range(24)):
            cooccurs = [phrase in text for text in texts if term in text.split()]
            if any(cooccurs) and math.log(
                sum(cooccurs) / len(cooccurs) / prior
            ) > -0.7 * math.log(prior):
                identifying_terms.add(term)
    result = collect_by_doc_id(
        sanitise(
            documents(spark, enumerate(texts)), protected_phrases, max_disclosure=0.7
        )
    )

    assert 5 < len(identifying_terms) < 20
    for doc_id, text in enumerate(texts):
        redacted = re.sub(r"blue pox|c\+\+ fever", "[PROTECTED]", text)
        expected = [
            "[TERM]" if word in identifying_terms else word for word in redacted.split()
        ]
        assert result[doc_id].sanitised.split() == expected


def test_query_scans_all_documents_and_counts_near_duplicates_once(spark, tmp_path):
    rows = [(n, generate_text(n, 10)) for n in range(100, 400)]
    rows += [(n, f"{generate_text(n, 30)} quorvath q@example.org") for n in range(8)]
    rows += [(20, "ask quorvath")]
    rows += [
        (30 + n, f"{generate_text(30)} xylophone 10.0.0.1 {generate_text(40 + n, 9)}")
        for n in range(8)
    ]
    rows += [(50, f"{generate_text(30)} xylophone"), (51, "a xylophone")]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = collect_by_doc_id(personal_data_spans(spark, str(tmp_path)))

    assert result[20].spans == "term:4:12"
    assert {n for n, row in result.items() if "term" in row.spans} == {*range(8), 20}


def test_scores_entities_found_in_only_one_or_two_documents(spark):
    rows = [(n, f"ask {generate_text(n, 10)} at example org") for n in range(100, 400)]
    cases = {
        "\U0001f600 Ask Quorvath at +1 555 010 0199": "\U0001f600 Ask [TERM] at [PHONE]",
        "ask brindlemoor at brindlemoor@example.org": "ask [TERM] at [EMAIL]",
        f"ozwick {generate_text(1)} 10.0.0.1": f"[TERM] {generate_text(1)} [IP]",
        "ask ozwick at 10.0.0.1": "ask [TERM] at [IP]",
        f"Xylophone {generate_text(2)} 10.0.0.2 Yarrowby": f"Xylophone {generate_text(2)} [IP] [TERM]",
        "Marimba at 10.0.0.3": "Marimba at [IP]",
        "a marimba": "a marimba",
    }
    rows += [*enumerate(cases), *[(50, "Marimba at 10.0.0.3")] * 20]
    result = collect_by_doc_id(sanitise(documents(spark, rows)))
    assert [result[n].sanitised for n in range(len(cases))] == list(cases.values())
    assert not any(result[n].spans for n in range(100, 400))


def test_scales_to_long_repetitive_texts_and_large_email_lists(spark):
    emails = " ".join(f"user{n}@example.org" for n in range(5000))
    repetitive_texts = [
        "a" * 300_000 + "@",
        "1" * 300_000,
        "1 " * 150_000,
        "x@y" + ".z" * 100_000,
    ]
    rows = [
        *enumerate(repetitive_texts),
        *((10 + n, f"{n}. {emails}") for n in range(3)),
    ]
    rows += [(20, "+1.2.3.4 5678 and more")]
    result = collect_by_doc_id(sanitise(documents(spark, rows)))
    assert [result[n].sanitised for n in range(4)] == [*repetitive_texts[:3], "[EMAIL]"]
    assert result[10].sanitised == "0." + " [EMAIL]" * 5000
    assert (len(result[20].spans), result[20].sanitised) == (2, "[PHONE] and more")


def test_empty_input_returns_no_rows(spark):
    assert sanitise(documents(spark, [])).isEmpty()
