"""Tests for word unmasking, using synthetic obfuscated and elongated spellings."""

import pyarrow as pa
import pytest

from skirmish.llm.masked_words import Unmasker

UNMASKER = Unmasker(["fuck", "fool", "idiot", "kill", "loser", "stupid", "you"])


@pytest.mark.parametrize(
    "masked, plain",
    [
        ("1d10t", "idiot"),
        ("id!ot!", "idiot!"),
        ('"1d1ot,"', '"idiot,"'),
        ("f**l", "fool"),
        ("f***", "fuck"),
        ("k.i.l.l.", "kill."),
        ("ki11", "kill"),
        ("id\u0456\u043et", "idiot"),
        ("stu\u200bpid", "stupid"),
        pytest.param("st" + "u" * 100_000 + "pid", "stupid", id="stretched"),
    ],
)
def test_restores_masked_words_and_preserves_punctuation(masked, plain):
    assert UNMASKER(pa.array(["a", masked, "b"])).to_pylist() == ["a", plain, "b"]


def test_leaves_unmatched_words_unchanged():
    words = "looser mp3 e.g. u.s.a. sk1ll 1d1om **** *a* 1001 you're".split()
    words += ["www.kill.org", "привет", "", "k" + "1l" * 100_000]

    assert UNMASKER(pa.array(words)).to_pylist() == words
    assert UNMASKER(pa.array([], pa.string())).to_pylist() == []
