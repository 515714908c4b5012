"""Find e-mail addresses, IP addresses, card and phone numbers in texts.

Rules find the usual spellings.  A character tagger (bidirectional LSTM with
CRF transitions) is trained on the spans that the rules find in a sample of
the corpus, and on the same kinds in spellings that no rule covers; it adds
what it finds outside the rules' spans.  It reads overlapping windows, and
each character takes its tag from the window in whose middle it stands, so
that spans come out whole across windows.

Every kind holds a digit or an ``@``: windows without either are not read.
The ends of a long e-mail address can lie there; an address that the tagger
finds at its ``@`` therefore takes in all characters that belong to it.
"""

from __future__ import annotations

import random
import re
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercata.llm.batches import map_texts
from mercata.llm.tables import read_table
from mercata.llm.tagger import Tagger

KINDS = ("email", "ip", "card", "phone")
#: Pieces of text, of so many characters at most, from which the tagger learns.
SAMPLE_PIECES = 2000
PIECE_CHARS = 600
TRAINING_WINDOWS = 4500
WINDOW, STEP = 64, 32
MARGIN = (WINDOW - STEP) // 2
SYMBOLS = 131

LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts behind a digit: it would have started there already.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
HINT = re.compile(r"[0-9@]")
#: What an address found by the tagger goes on with, to the left and to the right.
NAME_CHARACTER = re.compile(r"[\w.%+-]")
DOMAIN_REST = re.compile(r"[\w-]*(?:\.[\w-]+)*")

Span = tuple[int, int, int]


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(number: str) -> bool:
    """Whether the digits' checksum is that of a card number."""
    total = sum(sum(divmod(int(d) * 2, 10)) if i % 2 else int(d) for i, d in enumerate(reversed(number)))
    return total % 10 == 0


def small_parts(text: str) -> bool:
    """Whether no number in it is above 255, however many zeros lead it."""
    parts = [p.lstrip("0") for p in re.findall("[0-9]+", text)]
    return all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses from left to right, found from their ``@``."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append((start, free))
        at = text.find("@", max(at + 1, free))
    return found


def rule_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` of everything the rules find, by kind and start."""
    if not HINT.search(text):
        return []
    spans = [(0, *s) for s in emails(text)]
    spans += [(1, *m.span()) for m in IP.finditer(text) if small_parts(m[0])]
    spans += [(2, *m.span()) for m in CARD.finditer(text) if 16 <= len(digits(m[0])) <= 19 and passes_luhn(digits(m[0]))]
    spans += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m[0])) <= 15]
    return spans


def symbols(text: str) -> np.ndarray:
    """One number per character: ASCII itself, other letters 128, other characters 129."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    other = codes >= 128
    if other.any():
        codes = codes.copy()
        codes[other] = [128 if chr(c).isalpha() else 129 for c in codes[other]]
    return codes.astype(np.int16)


def windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The windows of a text that hold a digit or ``@``, and where their middles start.

    Beyond the text's ends stands symbol 130.
    """
    codes = symbols(text)
    cells = -(-len(codes) // STEP)
    padded = np.full(cells * STEP + 2 * MARGIN, 130, dtype=np.int16)
    padded[MARGIN:MARGIN + len(codes)] = codes
    view = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STEP]
    hinted = np.concatenate(([0], np.cumsum(((padded >= 48) & (padded <= 57)) | (padded == 64))))
    at = np.arange(cells) * STEP
    live = np.flatnonzero(hinted[at + WINDOW] > hinted[at])
    return view[live], live * STEP


def tags_of(length: int, spans: list[Span]) -> np.ndarray:
    """0 outside; for kind k, ``2k + 1`` on a span's first character and ``2k + 2`` on the others."""
    tags = np.zeros(length, dtype=np.int64)
    for kind, start, end in spans:
        tags[start:end] = 2 * kind + 2
        tags[start] = 2 * kind + 1
    return tags


def tagged_spans(tags: np.ndarray) -> list[Span]:
    spans: list[list[int]] = []
    for i in np.flatnonzero(tags):
        kind, first = (int(tags[i]) - 1) // 2, tags[i] % 2 == 1
        if spans and not first and spans[-1][0] == kind and spans[-1][2] == i:
            spans[-1][2] = int(i) + 1
        else:
            spans.append([kind, int(i), int(i) + 1])
    return [tuple(s) for s in spans]


def plausible(kind: int, text: str) -> bool:
    """Whether a tagged string can be what its tag says."""
    number = digits(text)
    if kind == 0:
        return bool(re.fullmatch(r"[\w.%+-]+\s?@\s?[\w-]+(\s?\.\s?[\w-]+)+", text))
    if kind == 1:
        return len(re.findall("[0-9]+", text)) == 4 and small_parts(text) and not re.search("[A-Za-z]", text)
    if kind == 2:
        return 16 <= len(number) <= 19 and passes_luhn(number) and not re.search("[A-Za-z]", text)
    return 10 <= len(number) <= 15 and bool(re.fullmatch(r"[(+]?[0-9][0-9 ()./-]*[0-9]", text))


def whole_addresses(text: str, spans: list[Span]) -> list[Span]:
    """The plausible ``spans``, each e-mail address drawn out to its ends; what it then covers goes."""
    found: list[Span] = []
    for kind, start, end in spans:
        free = found[-1][2] if found else 0
        if start < free:
            continue
        if kind == 0 and "@" in text[start:end]:
            while start > free and NAME_CHARACTER.match(text[start - 1]):
                start -= 1
            end = DOMAIN_REST.match(text, end).end()
        if plausible(kind, text[start:end]):
            found.append((kind, start, end))
    return found


def made_up(rng: random.Random) -> tuple[int | None, str]:
    """A kind and a spelling of it that the rules miss, or None and a number of another sort."""
    some = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    kind = rng.choice([0, 1, 2, 3, 3, None, None, None])
    if kind == 0:
        name = "".join(rng.choice("abcdefghijklmnorstuvw.") for _ in range(rng.randrange(4, 12))).strip(".") + rng.choice(["", some(2)])
        return kind, f"{name or 'a'}{rng.choice([' @ ', '@ ', ' @'])}{rng.choice(['mail', 'post', 'web'])}{rng.choice(['', some(1)])}.{rng.choice(['example', 'test'])}.{rng.choice(['com', 'org', 'net'])}"
    if kind == 1:
        return kind, rng.choice([" . ", ",", "-", "[.]"]).join(str(rng.randrange(256)) for _ in range(4))
    if kind == 2:
        body = rng.choice("3456") + some(14)
        number = next(body + d for d in "0123456789" if passes_luhn(body + d))
        return kind, rng.choice([".", "_", "/", "  "]).join(number[i:i + 4] for i in range(0, 16, 4))
    if kind == 3:
        a, b, c = some(3), some(3), some(4)
        return kind, rng.choice([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"0{a} {b} {c}", f"001 {a} {b} {c}", f"({a}){b}-{c}"])
    year = f"{rng.choice(['19', '20'])}{some(2)}"
    return None, rng.choice([
        year, f"{year}-0{rng.randrange(1, 10)}-{rng.randrange(10, 29)}", f"{rng.randrange(10, 24)}:{rng.randrange(10, 60)}", f"${some(2)}.{some(2)}", f"{some(1)}.{some(1)}",
        f"version {some(1)}.{some(1)}.{some(1)}", f"978-3-{some(2)}-{some(6)}-{some(1)}", "%040x" % rng.getrandbits(160), some(rng.randrange(5, 22)), f"{some(1)},{some(3)},{some(3)}",
        f"{year}-{year}", f"@{rng.choice(['home', 'anna', 'work'])}", f"{some(3)}/{some(3)}", f"No. {some(6)}", " ".join(some(2) for _ in range(5)),
    ])


def training_set(pieces: list[str], seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Windows and tags: as the rules see the pieces, and with made-up spellings set into them."""
    rng = random.Random(seed)
    found, tags = [], []

    def add(text: str, spans: list[Span]) -> None:
        view, starts = windows(text)
        padded = np.zeros(len(text) + 2 * WINDOW, dtype=np.int64)
        padded[MARGIN:MARGIN + len(text)] = tags_of(len(text), spans)
        found.extend(view)
        tags.extend(padded[s:s + WINDOW] for s in starts)

    for piece in pieces:
        if len(found) >= TRAINING_WINDOWS // 3:
            break
        add(piece, rule_spans(piece))
    around = pieces or ["plain words stand around it, here and there"]
    while len(found) < TRAINING_WINDOWS:
        text = rng.choice(around)
        start = rng.randrange(max(1, len(text) - 80))
        left = text[start:start + rng.randrange(50)] + rng.choice([" ", " ", "\n", ": ", ", "])
        right = rng.choice([" ", ". ", ", ", "\n", ""]) + text[start + 50:start + 50 + rng.randrange(50)]
        kind, spelling = made_up(rng)
        whole, end = left + spelling + right, len(left) + len(spelling)
        own = [] if kind is None else [(kind, len(left), end)]
        add(whole, own + [s for s in rule_spans(whole) if not own or s[2] <= len(left) or end <= s[1]])
    return np.stack(found), np.stack(tags)


def train(docs: DataFrame, text: str = "text") -> Tagger:
    """A tagger fitted to ``SAMPLE_PIECES`` pieces of the texts, those with the smallest hashes.

    A piece stands around the first digit or ``@`` of its text.
    """
    first = F.regexp_instr(F.col(text), F.lit("[0-9@]"))
    piece = F.substring(F.col(text), F.greatest(F.lit(1), first - PIECE_CHARS // 4), F.lit(PIECE_CHARS))
    pieces = docs.filter(first > 0).select(piece.alias("piece"))
    # Twice the wanted share of the hashes, so that no task brings more than its part of the sample.
    share = min(1.0, 2 * SAMPLE_PIECES / max(1, docs.filter(F.col(text).rlike("[0-9@]")).count()))
    low = F.pmod(F.xxhash64("piece"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1
    sample = pieces.filter(low).distinct().orderBy(F.xxhash64("piece"), "piece").limit(SAMPLE_PIECES)
    return Tagger(SYMBOLS, 2 * len(KINDS) + 1).fit(*training_set([r.piece for r in sample.collect()]))


def learned_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """The tagger's plausible spans in each text."""
    views, middles, owners = [], [], []
    for i, text in enumerate(texts):
        if HINT.search(text):
            view, starts = windows(text)
            views.append(view)
            middles.append(starts)
            owners.append(i)
    found: list[list[Span]] = [[] for _ in texts]
    if not views:
        return found
    every = np.concatenate(views)
    tagged = np.concatenate([tagger.tag(every[i:i + 1024])[:, MARGIN:MARGIN + STEP] for i in range(0, len(every), 1024)])
    at = 0
    for i, starts in zip(owners, middles):
        own = tagged[at:at + len(starts)]
        at += len(starts)
        if own.any():
            tags = np.zeros(len(texts[i]) + STEP, dtype=np.int64)
            tags[(starts[:, None] + np.arange(STEP)).ravel()] = own.ravel()
            found[i] = whole_addresses(texts[i], tagged_spans(tags[:len(texts[i])]))
    return found


RESULT = T.StructType([
    *(T.StructField(f"n_{k}", T.LongType()) for k in KINDS),
    T.StructField("base_spans", T.StringType()),
    T.StructField("spans", T.StringType()),
])


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


def find_spans(texts: list[bytes], tagger: Tagger) -> list:
    """The columns of ``RESULT`` for a list of texts."""
    decoded = [t.decode() for t in texts]
    rows = []
    for text, learned in zip(decoded, learned_spans(decoded, tagger)):
        base = rule_spans(text)
        taken = [(a, b) for _, a, b in base]
        more = [s for s in learned if not any(s[1] < b and a < s[2] for a, b in taken)]
        rows.append((*(sum(s[0] == k for s in base) for k in range(len(KINDS))), _joined(base), _joined(base + more)))
    return list(map(list, zip(*rows)))


def find_personal_data(docs: DataFrame, keep: list[str], text: str = "text", tagger: Tagger | None = None) -> DataFrame:
    """The columns ``keep`` with the number of rule spans per kind and the spans themselves.

    ``base_spans`` lists the rules' spans as ``kind:start:end`` (characters,
    end exclusive) by kind and start, ``spans`` those and the tagger's.  Null
    and empty texts have none; repeated rows are judged alike.
    """
    return map_texts(docs, partial(find_spans, tagger=tagger or train(docs, text)), RESULT, keep, text)


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    found = find_personal_data(read_table(spark, root, "documents"), ["doc_id"])
    return found.select("doc_id", *(f"n_{k}" for k in KINDS), F.sha2("base_spans", 256).alias("base_sha256"), "spans")
