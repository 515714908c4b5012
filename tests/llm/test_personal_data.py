import random
import re

import numpy as np
from llm_cases import SCHEMA, documents, odd_texts, prose
from mercata.llm.personal_data import KINDS, SYMBOLS, digits, find_personal_data, learned_spans, made_up, passes_luhn, rule_spans, train, training_set
from mercata.llm.tagger import Tagger

#: Personal data made up for the test.
SPELLED = [
    "mail a.b+c@mail5.example.com, or x@y or @b.com a@b@c.de. now", "host 10.0.0.255 and 300.1.1.1 and 1.2.3.4.5 and 1.2.3", "card 4111 1111 1111 1111 and 4111-1111-1111-1112 1 22",
    "call +1 (743) 555-3824. or +49 30 1234567 - or +1 22 or ++12345678", "é 4111111111111111 ü 🙂 a@b.co 🙂 +12345678", "1" * 3000, "a" * 3000 + "@", "+1" * 500,
    "x@y.z@y.z a@-.-", "١٢٣ 12345678 4111111111111111.1.1.1",
]
RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    checks = {
        "email": lambda m: True, "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
        "card": lambda m: 16 <= len(digits(m)) <= 19 and passes_luhn(digits(m)), "phone": lambda m: 8 <= len(digits(m)) <= 15,
    }
    return [(KINDS.index(k), *m.span()) for k, rule in RULES.items() for m in re.finditer(rule, text) if checks[k](m[0])]


def test_rules_equal_their_plain_patterns():
    rng = random.Random(2)
    mixed = ["".join(rng.choice("a1.@+- (2)é") for _ in range(60)) for _ in range(800)]
    for text in SPELLED + [t or "" for t in odd_texts()] + mixed:
        assert rule_spans(text) == plain_spans(text), text


def test_leading_zeros_do_not_count():
    # Made-up addresses; the second has a number too long to convert as it stands.
    zeros = "0" * 5000
    assert rule_spans("1.2.3.004") == [(1, 0, 9)]
    assert [s for s in rule_spans(f"1.2.3.{zeros}4") if s[0] == 1] == [(1, 0, 5007)]
    assert not [s for s in rule_spans(f"1.2.3.{zeros}400") if s[0] == 1]


def test_gradients_are_those_of_the_likelihood():
    import itertools

    tagger = Tagger(5, 3, hidden=3)
    tagger.weights = {k: v.astype(np.float64) for k, v in tagger.weights.items()}
    rng = np.random.default_rng(1)
    windows, tags = rng.integers(0, 5, (2, 4)), rng.integers(0, 3, (2, 4))

    def loss():
        scores = tagger._read(windows) @ tagger.weights["output"] + tagger.weights["bias"]
        moves, total = tagger.weights["moves"], 0.0
        for i in range(2):
            path = lambda p: sum(scores[t, i, k] for t, k in enumerate(p)) + sum(moves[a, b] for a, b in zip(p, p[1:]))
            total += np.log(sum(np.exp(path(p)) for p in itertools.product(range(3), repeat=4))) - path(tags[i])
        return total / 2

    found = tagger.gradients(windows, tags)
    for name, weight in tagger.weights.items():
        for place in [tuple(rng.integers(0, n) for n in weight.shape) for _ in range(6)]:
            old = weight[place]
            weight[place] = old + 1e-2
            high = loss()
            weight[place] = old - 1e-2
            low = loss()
            weight[place] = old
            assert abs((high - low) / 2e-2 - found[name][place]) < 2e-3, (name, place)


def test_tagger_finds_held_out_spellings():
    texts = [prose(i, 100, 3000) for i in range(40)]
    tagger = Tagger(SYMBOLS, 2 * len(KINDS) + 1).fit(*training_set(texts))
    rng = random.Random(99)
    right = wrong = missed = 0
    for i in range(400):
        kind, spelling = made_up(rng)
        left = prose(1000 + i, 12, 3000) + " "
        found = learned_spans([left + spelling + " " + prose(2000 + i, 12, 3000)], tagger)[0]
        wanted = [] if kind is None else [(kind, len(left), len(left) + len(spelling))]
        right += found == wanted
        wrong += any(s not in wanted for s in found)
    assert right >= 360 and wrong <= 12, (right, wrong)


def test_long_addresses_are_whole_wherever_they_stand():
    # Made-up addresses among words without digits, so that only the windows around the @ are read.
    words = lambda *a: prose(*a).translate(str.maketrans("0123456789", "ghijklmnop"))
    tagger = Tagger(SYMBOLS, 2 * len(KINDS) + 1).fit(*training_set([words(i, 100, 3000) for i in range(40)]))
    for address in (
        "anna.smith @ physics.university.example.org", "christopher.johnson @ example.org",
        "maximiliane.von.hohenstein-waldenburg @ mail.example.com", "bob @ mail.department-of-physics.university.example.org",
    ):
        for offset in range(32):
            left = words(77, 30, 3000)[:40 + offset] + " "
            found = learned_spans([left + address + " " + words(78, 12, 3000)], tagger)[0]
            assert found == [(0, len(left), len(left) + len(address))], (address, offset)


def test_results_hold_all_rule_spans(spark):
    texts = odd_texts() + SPELLED
    docs = documents(spark, texts)
    found = {r.doc_id: r for r in find_personal_data(docs, ["doc_id"], tagger=train(docs)).collect()}
    for i, text in enumerate(texts):
        base = [f"{KINDS[k]}:{a}:{b}" for k, a, b in plain_spans(text or "")]
        r = found[i]
        assert r.base_spans == ",".join(base) and set(base) <= set(filter(None, r.spans.split(",")))
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(b.startswith(k) for b in base) for k in KINDS]


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], SCHEMA), ["doc_id"]).count() == 0
