"""Pattern findings against a plain search at every position, and time on very long settings files."""

import random
import time

from thermolake.llm.secrets import KINDS, find_secrets

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_VALUE = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"


def _assignment(text, at):
    """End of an assignment that starts here and of its value's first character, or None: read one character at a time."""
    name = next((n for n in _NAMES if text[at : at + len(n)].lower() == n and text[at : at + len(n)].isascii()), None)
    if name is None:
        return None
    i = at + len(name)
    i += text[i : i + 1] in ('"', "'") and text[i : i + 1] != ""
    while text[i : i + 1] == " ":
        i += 1
    if text[i : i + 1] not in (":", "="):
        return None
    i += 1
    while text[i : i + 1] == " ":
        i += 1
    i += text[i : i + 1] in ('"', "'") and text[i : i + 1] != ""
    end = i
    while end < len(text) and text[end] in _VALUE:
        end += 1
    return (i, end) if end > i else None


def _run(text, at, allowed):
    end = at
    while end < len(text) and text[end] in allowed:
        end += 1
    return end


def _expected(text):
    found, at = [], 0
    while at < len(text):
        value = _assignment(text, at)
        if value and value[1] - value[0] >= 8:
            found.append((at, "assign", value[1]))
        at = value[1] if value else at + 1
    for kind, first, allowed, least in (("access", "AKIA", _VALUE[:26] + "0123456789", 16), ("hex", "", "0123456789abcdef", 32)):
        at = 0
        while at < len(text):
            end = _run(text, at + len(first), allowed) if text.startswith(first, at) else at
            if end > at + len(first) and end - at >= least:
                found.append((at, kind, end))
            at = max(end, at + 1)
    return sorted(found, key=lambda f: (f[0], KINDS.index(f[1])))


def test_pattern_findings_equal_a_plain_search():
    # Made-up text of pieces that nearly are credentials.
    draw = random.Random(2)
    pieces = ["password", "Secret", "TOKEN", "api_key", "apikey", "ſecret", ":", "=", " ", '"', "'", "\n", "abc", "A1b2C3d4", "AKIA", "0123456789ABCDEF", "0af3" * 9, "ß", "=="]
    for _ in range(3000):
        text = "".join(draw.choices(pieces, k=draw.randint(0, 25)))
        assert [(s, KINDS[k], e) for s, k, e in find_secrets(text) if k < 3] == _expected(text), text


def test_very_long_settings_take_time_in_proportion():
    # Made-up settings: many findings, and a constant that every line makes longer.
    def seconds(lines):
        text = "".join(f'password = "Zx9$kk{i}Lq0p"\ndb_pwd = db_pwd + "Qw8#{i}mm2Zt"\n' for i in range(lines))
        begin = time.process_time()
        found = find_secrets(text)
        assert sum(k == 3 for _, k, _ in found) >= lines
        return time.process_time() - begin

    seconds(1000)
    assert seconds(80_000) < 40 * max(seconds(8000), 0.05)
