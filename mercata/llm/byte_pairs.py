"""Byte-pair encoding as a transducer that is built while texts are read.

A chain of tokens is the encoding of its bytes if no two neighbours would have
merged across their border.  Reading left to right, an automaton can therefore
follow every way in which the token now being read may have begun.  Its sets of
such ways are the states of a deterministic transducer; states and steps are
made when a text first needs them, and kept for later texts.  A token comes out
as soon as all remaining ways agree on it, which takes no more bytes than the
longest token has.
"""

from __future__ import annotations

import base64
import codecs
from collections.abc import Iterable, Iterator
from os.path import commonprefix

#: A way to read the bytes so far: tokens not yet given out, the last whole token (-1: none), the bytes after it.
Way = tuple[tuple[int, ...], int, bytes]
#: States kept at once, about 400 MB.
MAX_STATES = 300_000
NEVER = 1 << 62


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a file of lines ``<base64> <rank>``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Merges:
    """Which tokens may stand side by side, by the ranks at which bytes merge."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        if {ranks.get(bytes([b])) for b in range(256)} != set(range(256)):
            raise ValueError("the single bytes must have the lowest 256 ranks")
        self._parts: dict[int, tuple[int, int] | None] = {}
        self._following: dict[tuple[int, int], bool] = {}

    def parts(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; none for a single byte or a token that no merge makes."""
        if token not in self._parts:
            pieces = [self.ranks[bytes([b])] for b in self.tokens[token]]
            while len(pieces) > 2:
                merged = [self.ranks.get(self.tokens[a] + self.tokens[b], token) for a, b in zip(pieces, pieces[1:])]
                lowest = min(merged)
                if lowest >= token:
                    break
                at = merged.index(lowest)
                pieces[at:at + 2] = [lowest]
            self._parts[token] = (pieces[0], pieces[1]) if len(pieces) == 2 else None
        return self._parts[token]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether the bytes of both tokens together are encoded as just these two; at the start ``left`` is -1."""
        allowed = self._following.get((left, right))
        if allowed is None:
            made = len(self.tokens[right]) == 1 or self.parts(right) is not None
            allowed = self._following[left, right] = made and (left < 0 or self._stay_apart(left, right))
        return allowed

    def forget(self) -> None:
        self._following.clear()

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo the merges of both tokens, latest first: the pieces at the border must never have merged before one grew.

        Of equal merges the leftmost comes first, so one at the border loses
        against one to its left and wins against one to its right.
        """
        left_grows = right_grows = NEVER
        while True:
            merged = self.ranks.get(self.tokens[left] + self.tokens[right], NEVER)
            if merged < left_grows and merged <= right_grows and merged < NEVER:
                return False
            parts = self.parts(max(left, right))
            if parts is None:
                return True
            if left > right:
                left_grows, left = left, parts[1]
            else:
                right_grows, right = right, parts[0]


class State(dict[int, "tuple[State, tuple[int, ...]]"]):
    """A state of the transducer: maps the next byte to the state after it and the tokens then certain."""

    __slots__ = ("transducer", "ways", "rest")

    def __init__(self, transducer: Transducer, ways: tuple[Way, ...]):
        self.transducer, self.ways = transducer, ways
        self.rest = ways[-1][0]  # what is left to give out if the bytes end here

    def __missing__(self, byte: int) -> tuple[State, tuple[int, ...]]:
        self[byte] = self.transducer.step(self.ways, byte)
        return self[byte]


class Transducer:
    """Tokens of byte strings, given out as soon as they are certain."""

    def __init__(self, ranks: dict[bytes, int]):
        self.merges = Merges(ranks)
        self.beginnings = {token[:size] for token in ranks for size in range(1, len(token))}
        self.states: dict[tuple[Way, ...], State] = {}

    def _state(self, ways: tuple[Way, ...]) -> State:
        state = self.states.get(ways)
        if state is None:
            state = self.states[ways] = State(self, ways)
        return state

    def step(self, ways: tuple[Way, ...], byte: int) -> tuple[State, tuple[int, ...]]:
        """The state that follows ``ways`` after ``byte``, and the tokens that all its ways share."""
        following = []
        added = bytes((byte,))
        ranks, beginnings, may_follow = self.merges.ranks, self.beginnings, self.merges.may_follow
        for waiting, last, begun in ways:
            read = begun + added
            if read in beginnings:
                following.append((waiting, last, read))
            token = ranks.get(read)
            if token is not None and may_follow(last, token):
                whole = ((*waiting, token), token, b"")
        following.append(whole)  # the bytes so far have one encoding, so just one way ends here
        certain = commonprefix([waiting for waiting, _, _ in following])
        if certain:
            following = [(waiting[len(certain):], last, begun) for waiting, last, begun in following]
        return self._state(tuple(following)), certain

    def read(self, data: Iterable[int]) -> Iterator[tuple[int, ...]]:
        """The tokens of the bytes ``data``: after each byte those that have become certain, at the end the rest."""
        if len(self.states) > MAX_STATES:
            self.states.clear()
            self.merges.forget()
        state = self._state((((), -1, b""),))
        for byte in data:
            state, certain = state[byte]
            if certain:
                yield certain
        yield state.rest


class Character(dict[int, "tuple[str, Character]"]):
    """A character cut by the border of a token: maps the next token to the text then complete and what is cut next.

    Each step is taken once by an incremental UTF-8 decoder, then remembered.
    """

    __slots__ = ("decoder", "begun")

    def __init__(self, decoder: Decoder, begun: bytes):
        self.decoder, self.begun = decoder, begun

    def __missing__(self, token: int) -> tuple[str, Character]:
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        text = machine.decode(self.begun + self.decoder.tokens[token])
        self[token] = text, self.decoder.cut(machine.getstate()[0])
        return self[token]


class Decoder:
    """Text of a stream of tokens; bytes that cannot be UTF-8 become U+FFFD."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.characters: dict[bytes, Character] = {}

    def cut(self, begun: bytes) -> Character:
        """The state after the bytes ``begun`` of an unfinished character (none: between characters)."""
        if begun not in self.characters:
            self.characters[begun] = Character(self, begun)
        return self.characters[begun]

    def read(self, ids: Iterable[int]) -> Iterator[str]:
        """The text of ``ids``, token by token."""
        character = self.cut(b"")
        for token in ids:
            text, character = character[token]
            yield text
        if character.begun:
            yield character.begun.decode(errors="replace")
