"""Tests for cleaning, stemming and patterns, using synthetic messages and hand-computed results."""

import re
import unicodedata
from collections import Counter
from functools import partial

import pytest
from hypothesis import given, strategies
from pyspark.sql import functions as F

from hamsieve.functions import cleaning
from hamsieve.functions.patterns import pattern_flags
from hamsieve.functions.stemming import stem_text, stem_word
from hamsieve.functions.tokens import split_words
from hamsieve.queries import text, text_sql
from hamsieve.sources.tables import create_local_table
from tests.support import assert_same_rows, connect, read_records


def evaluate_expression(spark, expression, texts):
    df = create_local_table(spark, [(value,) for value in texts], "text string")
    return [row[0] for row in df.select(expression(F.col("text"))).collect()]


def test_clean_text_masks_entities_and_drops_punctuation(spark):
    examples = {
        "FREE!! Call 0800-123-4567 now, win £500": "free call PHONENUM now win NUMBER",
        "Win $500 cash!!! $$ www.win.example/x": "win CURRENCY NUMBER cash CURRENCY CURRENCY URL",
        "café ﬁne ½ x² ＄5": "cafe fine NUMBER x2 CURRENCY NUMBER",
        "mail me@x.example or HTTPS://a.example?c=1": "mail EMAIL or URL",
        "_a_ 12_3 a-b can't": "_a_ 12_3 a b can t",
        "!!! ...": "",
        None: "",
    }
    assert evaluate_expression(spark, cleaning.clean_text, examples) == list(
        examples.values()
    )


def test_clean_sms_marks_repeated_punctuation_and_expands_shorthand(spark):
    examples = {
        "u r gr8, c u 2 nite?? thx": "you are great c you NUMBER nite REPEAT_PUNC thanks",
        "can't! bit.ly/a": "can't URL",
        "!!! ...": "REPEAT_PUNC",
    }
    assert evaluate_expression(spark, cleaning.clean_sms, examples) == list(
        examples.values()
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, "get NUMBER at URL"),
        ({"keep_currency": True}, "get CURRENCY NUMBER at URL"),
        ({"mask_urls": False}, "get NUMBER at www a example"),
        ({"lowercase": False}, "Get NUMBER at URL"),
    ],
)
def test_cleaning_options(spark, options, expected):
    cleaned = evaluate_expression(
        spark, partial(cleaning.clean_text, **options), ["Get €5 at WWW.a.example"]
    )
    assert cleaned == [expected]


def test_ascii_folding_and_tokenization_match_python_unicode_handling(spark):
    all_chars = (chr(code_point) for code_point in range(0x20000))
    characters = "".join(
        c for c in all_chars if unicodedata.category(c) not in ("Cs", "Cn")
    )
    texts = [
        characters[start : start + 500] for start in range(0, len(characters), 500)
    ]
    folded = [
        "".join(filter(str.isascii, unicodedata.normalize("NFKD", t))).lower()
        for t in texts
    ]
    assert evaluate_expression(spark, cleaning.fold_to_ascii, texts) == folded
    assert evaluate_expression(spark, split_words, texts) == [t.split() for t in texts]


def test_patterns_respect_unicode_word_boundaries(spark):
    examples = {
        "claim your free gift": {"free_offer", "winning"},
        "urgent: reply now": {"urgent", "action_demand", "formal_punct"},
        "got å£5": {"currency", "unicode_artifacts"},
        "xür r": {"sms_shorthand"},
        "u2 4me": {"number_sub"},
        "555.555 0142 a.com": {"phone_num", "url"},
        "asap ür": set(),
    }

    def build_flags_struct(message):
        return F.struct(
            *(flag.alias(name) for name, flag in pattern_flags(message).items())
        )

    flags = evaluate_expression(spark, build_flags_struct, examples)
    actual = [
        {name for name, is_set in row.asDict().items() if is_set} for row in flags
    ]
    assert actual == list(examples.values())


# Fully stemmed examples from Porter's paper, followed by cases for the algorithm's extensions.
EXPECTED_STEMS = """
    caresses caress  ponies poni  caress caress  cats cat  feed feed  agreed agre  bled bled
    plastered plaster  motoring motor  sing sing  conflated conflat  troubled troubl  sized size
    hopping hop  tanned tan  falling fall  hissing hiss  fizzed fizz  failing fail  filing file
    happy happi  relational relat  conditional condit  rational ration  valenci valenc
    hesitanci hesit  digitizer digit  conformabli conform  radicalli radic  differentli differ
    vileli vile  analogousli analog  vietnamization vietnam  predication predic  operator oper
    feudalism feudal  decisiveness decis  hopefulness hope  callousness callous  formaliti formal
    sensitiviti sensit  sensibiliti sensibl  triplicate triplic  formative form  formalize formal
    electriciti electr  electrical electr  hopeful hope  goodness good  revival reviv
    allowance allow  inference infer  airliner airlin  gyroscopic gyroscop  adjustable adjust
    defensible defens  irritant irrit  replacement replac  adjustment adjust  dependent depend
    adoption adopt  homologou homolog  communism commun  activate activ  angulariti angular
    homologous homolog  effective effect  bowdlerize bowdler  probate probat  rate rate
    cease ceas  controll control  roll roll  generalizations gener  oscillators oscil

    is is  sky sky  skies sky  news news  dying die  outings outing  proceed proceed  ties tie
    died die  spied spi  flies fli  owed owe  aging age  enjoy enjoy  cry cri  bys by  say say
    conditionally condit  possibly possibl  hopefully hope  geology geolog  agreement agreement
    opinion opinion  his hi  only onli  a11ed a1  it's it'  URL URL  CURRENCY CURRENCY
""".split()


def test_stem_word_returns_expected_stems():
    expected = dict(zip(EXPECTED_STEMS[::2], EXPECTED_STEMS[1::2]))
    assert {word: stem_word(word) for word in expected} == expected


@given(strategies.text("abeilnstyzdg1", max_size=14))
def test_stem_is_nonempty_and_no_longer_than_input(word):
    assert bool(word) <= len(stem_word(word)) <= len(word)


def test_stem_text_stems_each_token(spark):
    texts = ["winning ponies URL winning", None, "", "cats"]
    assert evaluate_expression(spark, stem_text, texts) == [
        "win poni URL win",
        None,
        "",
        "cat",
    ]


def test_stem_vocabulary_counts_lowercase_alphanumeric_tokens(spark, tables):
    words = (
        w
        for r in read_records(tables, "sms_prepared")
        for w in (r["cleaned_text"] or "").split()
    )
    counts = Counter(word for word in words if re.fullmatch("[a-z0-9]+", word))
    expected = [(word, stem_word(word), count) for word, count in counts.items()]
    assert_same_rows(text.stem_vocabulary(spark, tables), expected)


def test_preprocess_documents_matches_sql_reference(spark, tables):
    duck = connect(tables)
    duck.sql(
        "CREATE OR REPLACE VIEW sms_raw AS SELECT doc_id AS row_id, text AS v2 FROM documents"
    )
    rows = duck.sql(
        f"""SELECT row_id, dense_rank() OVER (ORDER BY toxic) - 1, cleaned_text, processed_text,
                   used_fallback
            FROM ({text_sql.CLEAN_TEXT}) JOIN ({text_sql.PROCESS_TEXT}) USING (row_id)
            JOIN labels ON row_id = doc_id WHERE toxic IS NOT NULL"""
    ).fetchall()
    expected = [
        (
            *leading_fields,
            (
                processed_text
                if used_fallback
                else " ".join(map(stem_word, processed_text.split()))
            ),
        )
        for *leading_fields, processed_text, used_fallback in rows
    ]
    assert_same_rows(text.preprocess_documents(spark, tables), expected)
