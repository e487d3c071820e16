"""Small test tables covering edge cases.

All IDs, texts, ratings and word lists are synthetic, and the malformed lines are
intentional.
"""

import math
import random
from datetime import datetime, timedelta, timezone

from traitlens.schema import EMOTIONS, MEASUREMENTS

START = datetime(2025, 2, 20, tzinfo=timezone.utc)
VLOGGERS = [f"V{i}" for i in range(1, 161)]
SKEWED_VLOGGER = "V7"
WORDS = [f"w{i}" for i in range(60)]

# Per-trait weights of a vlogger's latent mood, which also affects their word frequencies.
MOOD_WEIGHTS = (0.6, -0.5, 0.3, 0.1, 0.0)

EDGE_CASE_TEXTS = {
    "NULL_TEXT": None,
    "EMPTY": "",
    "BLANK": " \t\r\n",
    "PUNCTUATION": "?! ... --",
    "NO_STOP_WORD": "Zebra quartz",
    "NO_POLAR_HIT": "The doctor\r",
    "POLARITY_ONLY": "AWESOME, awesome\n\n",
    "ODD CHARACTERS+é%20": "I’m I'm 3.14 1,000 re-do u.s.a. café café ЖУК x² 😀 null\r\nNA",
    "V1_A": "I envious you\rtrue weird",
    "_UNDERSCORE": "you " * 3 + "a" * 400,
    ".DOT": "w1 w2 I",
    'QUOTE",COMMA': "w3 w4 you",
}

SCORE_HEADER = "vlogId Extr Agr Cons Emot Open\n"
SIDE_FILES = [
    (
        "scores",
        SCORE_HEADER + "V1 1 2 3 4 5\nV1 2 2 3 4 5\n\nV7 4.5 NA  4 5\nV14 3 3 3 3 3",
    ),
    (
        "scores",
        '"Open" "vlogId" "Extr" "note"\r\n1e0 "V7" +2.5 "a b"\r\n.5 "NEW" 3. "NA"\r\n',
    ),
    (
        "scores",
        SCORE_HEADER
        + 'V2 4,5 2 3 4 5\nV3 n/a 2 3 4 5\nV4 1\n"V5 1 2 3 4 5\n 1 2 3 4 5\n',
    ),
    (
        "scores",
        SCORE_HEADER + "V8 NaN 2 3 4 5\nV9 1d 2 3 4 5\nNA 1 2 3 4 5\nV21 5 4 3 2 1\n",
    ),
    ("scores", SCORE_HEADER + "V21 6 6 6 6 NA\nV28 1 2 3 4 5 6\nV35 1 2 3 4 5\r"),
    ("scores", "vlogId Extr Extr\nV1 1 1\n"),
    ("scores", 'vlogId "Extr\nV1 1\n'),
    ("scores", "\n" + SCORE_HEADER + "V1 1 2 3 4 5\n"),
    ("scores", None),
    (
        "gender",
        'vlogId gender\nV1 Male\nV2 "Male "\nV3 "Not stated"\nV4 NA\nV5 ""\nNA Male\nV6\n',
    ),
    (
        "gender",
        'gender vlogId\r\nmale V1\r\n\r\nFe"male V2\r\n"a""b" V3\r\n"Male"x V4\r\n \r\n',
    ),
    ("gender", "vlogId\nV1\nV1\n"),
    ("gender", "id gender\nV1 Male\nV2 Male\n"),
    ("gender", "vlogId gender"),
    ("gender", ""),
    (
        "audiovisual",
        "vlogId time.speaking bit.rate\nV1 0.5 2000000\nV2 NA -3\nV3 1,5 2\nV1 6e-1 7",
    ),
    (
        "audiovisual",
        'pitch.mean "vlogId" new.one\n120 "V1" NA\nn/a V2 NA\n130.5 NEW NA\n',
    ),
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for every table, keyed by table name."""
    rng = random.Random(11)
    moods = {vlogger: rng.gauss(0, 1) for vlogger in VLOGGERS}
    transcripts = _make_transcripts(rng, moods)
    return {
        "transcripts": transcripts,
        "vloggers": _make_vloggers(rng),
        "trait_scores": _make_scores(rng, moods),
        "audiovisual": _make_measurements(rng, moods),
        # Pairs of files share a timestamp to exercise tie-breaking by path.
        "side_files": [
            (
                f"side/{i}/{kind}.csv",
                kind,
                content,
                START + timedelta(days=i // 2 * 29 % 70),
            )
            for i, (kind, content) in enumerate(SIDE_FILES)
        ],
        "documents": [
            (doc_id, text and text.replace("you", "he").replace("I", "It"))
            for doc_id, (_, _, text, _) in enumerate(transcripts)
        ],
        **_make_word_lists(),
    }


def _make_transcripts(rng: random.Random, moods: dict[str, float]) -> list[tuple]:
    def make_text(mood: float) -> str:
        weights = [
            math.exp(mood * (-1) ** rank / 2) / (1 + rank / 4) for rank in range(60)
        ]
        length = rng.randint(40, 120)
        words = rng.choices([*WORDS, "I", "you", "the"], [*weights, 2, 2, 3], k=length)
        return " ".join(words) + rng.choice(["", ".\n", "!\r\n"])

    vloggers = VLOGGERS[:-3] + VLOGGERS[:20] + [SKEWED_VLOGGER] * 230
    texts = [(vlogger, make_text(moods[vlogger])) for vlogger in vloggers]
    texts += [
        texts[0],
        ("v1", make_text(0)),
        ("V1 copy", make_text(0)),
        *EDGE_CASE_TEXTS.items(),
    ]
    rng.shuffle(texts)
    return [
        (
            f"t/{i}/{vlogger}.txt",
            vlogger,
            text,
            START + timedelta(hours=rng.randrange(1500)),
        )
        for i, (vlogger, text) in enumerate(texts)
    ]


def _make_vloggers(rng: random.Random) -> list[tuple]:
    gender_overrides = {
        "V1": None,
        "V2": None,
        "V3": "male",
        "V4": "Male ",
        "V5": "NA",
        "V6": "",
    }
    rows = [
        (vlogger, gender_overrides.get(vlogger, rng.choice(["Male", "Female"])))
        for vlogger in [*VLOGGERS, *EDGE_CASE_TEXTS]
    ]
    return rows + rows[:8]


def _make_scores(rng: random.Random, moods: dict[str, float]) -> list[tuple]:
    rated_ids = [vlogger for i, vlogger in enumerate(VLOGGERS, 1) if i % 7]
    scores = {
        vlogger: [
            round(rng.gauss(4 + w * moods.get(vlogger, 0), 0.6), 1)
            for w in MOOD_WEIGHTS
        ]
        for vlogger in [*rated_ids, "NO_POLAR_HIT", "EMPTY", "STRANGER"]
    }
    invalid_scores = [
        (0, None),
        (0, math.nan),
        (0, math.inf),
        (1, None),
        (2, math.nan),
        (4, -math.inf),
    ]
    for vlogger, (trait_index, value) in zip(rated_ids[10:], invalid_scores):
        scores[vlogger][trait_index] = value
    rows = [(vlogger, *values) for vlogger, values in scores.items()]
    return rows + rows[5:15]


def _make_measurements(rng: random.Random, moods: dict[str, float]) -> list[tuple]:
    measurements = {}
    for vlogger in [*VLOGGERS[2:], "V1_A", "STRANGER", "ONLY_MEASURED"]:
        values = {name: round(rng.gauss(5, 1), 1) for name in MEASUREMENTS}
        values["time_speaking"] = round(
            rng.gauss(0.6 + moods.get(vlogger, 0) / 20, 0.1), 2
        )
        values["energy_mean"] = rng.gauss(1e-3, 2e-4)
        values["energy_sd"] = values["energy_mean"] / 2 + rng.gauss(0, 2e-5)
        values["bit_rate"] = rng.gauss(3e6, 5e5)
        values["sample_khz"] = 44.1
        measurements[vlogger] = values
    measurements["V20"]["pitch_mean"] = measurements["V14"]["time_speaking"] = math.nan
    measurements["V22"]["motion_mean"] = math.inf
    measurements["V23"]["face_share"] = measurements["V21"]["sample_khz"] = None
    rows = [(vlogger, *values.values()) for vlogger, values in measurements.items()]
    return rows + rows[15:22]


def _make_word_lists() -> dict[str, list[tuple]]:
    stop_words = [
        (word, name)
        for word in ("i", "you", "the")
        for name in ("SMART", "snowball", "onix")
    ]
    emotions = [(word, EMOTIONS[i % 10]) for i, word in enumerate(WORDS[:40])]
    emotions += [(word, EMOTIONS[i * 3 % 10]) for i, word in enumerate(WORDS[:12])]
    sentiments = ("positive", "negative")
    polarities = [
        (word, sentiments[i % 2]) for i, word in enumerate(WORDS[:20] + WORDS[44:50])
    ]
    return {
        "stop_words": [
            *stop_words,
            stop_words[0],
            ("i'm", "SMART"),
            ("Zebra", "onix"),
            ("w9", "onix"),
        ],
        "emotion_lexicon": [
            *emotions,
            ("doctor", "trust"),
            ("weird", "Unusual"),
            ("null", "fear"),
            ("NA", "fear"),
            ('two, "words" ', "joy"),
            ("", "joy"),
        ],
        "polarity_lexicon": [
            *polarities,
            polarities[1],
            ("awesome", "positive"),
            ("envious", "positive"),
            ("envious", "negative"),
            ("true", "neutral"),
        ],
        "valence_lexicon": [(word, i % 11 - 5) for i, word in enumerate(WORDS[5:35])],
    }
