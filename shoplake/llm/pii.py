"""Personal data in texts: fixed patterns, and a conditional random field for what patterns can't fix.

Patterns find e-mail addresses, IP addresses, card numbers and international
phone numbers.  A linear-chain conditional random field over word shapes,
trained on a small labelled table, adds spans that need their surroundings to
be told apart: spelled-out addresses, local phone numbers, passwords and keys.
It looks at words near a digit or a marker such as "@" or "="; texts without
those have no spans by definition.  Viterbi decoding runs over all such places
of a batch in step.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LOCAL = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

# Made-up examples for training: a span is written as {kind:words}.
EXAMPLES = """
please write to {email:anna at example dot com} for the papers
you can reach me at {email:j.smith (at) mail (dot) example (dot) org} any time
contact {email:info [at] shop.example [dot] net} or visit us
meine Adresse ist {email:paul at beispiel dot de} danke
escribe a {email:maria at correo dot example dot es} por favor
call me on {phone:555-0142} after five
my phone number is {phone:(555) 555-0199} at work
tel {phone:030 555 0123} or ask at the desk
phone: {phone:555 0170} between 9 and 17
ruf an unter {phone:089/5550123} bitte
telefono {phone:91 555 01 23} por la tarde
the login is {secret:password=hunter2abc} do not share
{secret:password=3fa9c1d27be04a5591} was in the log
use {secret:api_key=AKzz93kd02kdk29d} for the service
set {secret:token=9f8e7d6c5b4a39281706} in the file
his {secret:passwd=Winter2020!} leaked
export {secret:SECRET_KEY="76ce86d4952db1ee140095c8"} first
we met at 5 and left at 7 on the train
there were 12 apples and 30 pears at 4 dollars
in 1999 the company had 2500 workers
section 3.2 has x = 5 and y = 10 as inputs
the price rose from 3.50 to 4.25 in 2021
chapter 12 page 345 line 6
on 2024-05-17 at 10:30 the meeting began
version 2.4.1 fixes bug 1234 in the parser
he scored 3-2 in the final at home
the 2nd and 3rd of May 2010 were warm
a = b + c is the rule and width=100 is the default
article 45 of law 12/2008 applies at once
see figure 7 and table 8 for 95% of cases
email us at the front desk or call at noon
room 101 is at the end of floor 10
call me at 5 or at 6 on the dot
it costs 20 EUR or 25 USD at the door
order 55512 has 3 items and weighs 12 kg
die Zahl 42 steht auf Seite 17 im Buch
en 2015 hubo 300 personas en la sala 4
le 14 juillet 1789 est une date connue
RFC 2616 defines status=404 and code=200
the ratio 16:9 fits at 1080 lines
"""
STATES = ("O", *(f"{p}-{k}" for k in ("email", "phone", "secret") for p in "BI"))
CUES = {"at", "(at)", "[at]", "dot", "(dot)", "[dot]", "phone", "phone:", "tel", "call", "telefono", "unter", "password", "key", "token"}
REACH = 4
WORD = re.compile(r"[^\x20\x09-\x0D]+")
# A place to look at: a word with a digit, "=", "@" or a spelled-out "at" or "dot" in brackets.
MARK = re.compile(r"[0-9=@]|[(\[](?:at|dot)[)\]]| dot ")


def shape(word: str) -> tuple[str, ...]:
    """The features of a word: its shape with and without lengths, its marker, and itself if it is a cue."""
    plain = "".join("0" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c for c in word[:40])
    short = re.sub(r"(.)\1+", r"\1", plain)
    digits = sum(c == "0" for c in plain)
    found = [f"s:{short[:8]}", f"d:{min(digits, 8)}:{len(plain) > 6}", f"e:{int('=' in word and word[-1:] != '=' and len(word) > 9)}:{min(digits, 3)}"]
    if word.lower() in CUES:
        found.append(f"w:{word.lower()}")
    return tuple(found)


def parse_examples(text: str = EXAMPLES) -> list[tuple[list[str], list[int]]]:
    """Words and state numbers of each labelled line."""
    rows = []
    for line in text.strip().splitlines():
        words, states = [], []
        for part in re.findall(r"\{\w+:[^}]*\}|[^ {]+", line):
            span = re.fullmatch(r"\{(\w+):(.*)\}", part)
            own = span[2].split() if span else [part]
            words += own
            states += [STATES.index(f"{'I' if i else 'B'}-{span[1]}") if span else 0 for i in range(len(own))]
        rows.append((words, states))
    return rows


class Tagger:
    """A linear-chain conditional random field; features of a word and of both neighbours feed its states."""

    def __init__(self, rows: list[tuple[list[str], list[int]]], steps: int = 150, rate: float = 0.3, decay: float = 0.003):
        self.numbers: dict[str, int] = {}
        coded = [(self._features(words, learn=True), np.array(states)) for words, states in rows]
        size = len(self.numbers) + 1
        self.emit, self.move = np.zeros((size, len(STATES))), np.zeros((len(STATES), len(STATES)))
        # An inner state can only follow a state of its own kind.
        self.barred = np.array([[b[0] == "I" and a[2:] != b[2:] for b in STATES] for a in STATES]) * -1e3
        sums = [np.zeros_like(self.emit) + 1e-8, np.zeros_like(self.move) + 1e-8]
        for _ in range(steps):
            slopes = [-decay * len(rows) * self.emit, -decay * len(rows) * self.move]
            for features, states in coded:
                score, move = self.emit[features].sum(axis=1), self.move + self.barred
                ahead, behind = score.copy(), np.zeros_like(score)
                for t in range(1, len(score)):
                    ahead[t] += np.logaddexp.reduce(ahead[t - 1][:, None] + move, axis=0)
                for t in range(len(score) - 2, -1, -1):
                    behind[t] = np.logaddexp.reduce(move + score[t + 1] + behind[t + 1], axis=1)
                whole = np.logaddexp.reduce(ahead[-1])
                gap = -np.exp(ahead + behind - whole)
                gap[np.arange(len(states)), states] += 1
                np.add.at(slopes[0], features, gap[:, None, :])
                for t in range(1, len(score)):
                    slopes[1] -= np.exp(ahead[t - 1][:, None] + move + score[t] + behind[t] - whole)
                    slopes[1][states[t - 1], states[t]] += 1
            for weights, slope, total in zip((self.emit, self.move), slopes, sums, strict=True):
                total += slope * slope
                weights += rate * slope / np.sqrt(total)
            self.emit[-1] = 0

    def _features(self, words: list[str], learn: bool = False) -> np.ndarray:
        """Feature numbers of each word, padded by the last number, which has no weight."""
        shapes = [(), *map(shape, words), ()]
        names = [[f"{side}{x}" for side in (-1, 0, 1) for x in shapes[i + side]] or [] for i in range(1, len(shapes) - 1)]
        if learn:
            for own in names:
                for name in own:
                    self.numbers.setdefault(name, len(self.numbers))
        out = np.full((len(words), 12), -1)
        for i, own in enumerate(names):
            known = [self.numbers[n] for n in own if n in self.numbers][:12]
            out[i, :len(known)] = known
        return out

    def decode(self, windows: list[list[str]]) -> list[np.ndarray]:
        """The most probable states of each window; windows of one batch advance together."""
        if not windows:
            return []
        sizes = np.array(list(map(len, windows)))
        score = np.zeros((len(windows), sizes.max(), len(STATES)))
        score[np.arange(sizes.max()) < sizes[:, None]] = self.emit[
            np.concatenate([self._features(x) for x in windows])].sum(axis=1)
        back, best, move = np.zeros(score.shape, np.int8), score[:, 0] + self.barred[0], self.move + self.barred
        for t in range(1, score.shape[1]):
            ways = best[:, :, None] + move
            back[:, t] = ways.argmax(axis=1)
            best = np.where((t < sizes)[:, None], ways.max(axis=1) + score[:, t], best)
        states, out = best.argmax(axis=1), np.zeros(score.shape[:2], np.int8)
        for t in range(score.shape[1] - 1, -1, -1):
            inside = t < sizes
            out[inside, t] = states[inside]
            states = np.where(inside, back[np.arange(len(states)), t, states], states)
        return [row[:n] for row, n in zip(out, sizes, strict=True)]


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind number) of what the patterns find, in code points; kinds are searched one by one."""
    spans, free = [], 0
    at = text.find("@")
    while at >= 0:
        run = text[free:at]
        start = free + len(run.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            spans.append((start, domain.end(), 0))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    if DIGIT.search(text):
        spans += [(m.start(), m.end(), 1) for m in IP.finditer(text)
                  if all(len(x.lstrip("0")) < 4 and int(x.lstrip("0") or 0) < 256 for x in m[0].split("."))]
        for kind, pattern, least, most in ((2, CARD, 12, 19), (3, PHONE, 9, 15)):
            for m in pattern.finditer(text):
                digits = re.sub(r"[^0-9]", "", m[0])
                if least <= len(digits) <= most and (kind == 3 or passes_luhn(digits)):
                    spans.append((m.start(), m.end(), kind))
    return sorted(spans, key=lambda s: (s[0], s[2]))


def nearby_words(text: str) -> Iterator[list[re.Match]]:
    """Runs of words within REACH of a mark; each mark is looked at once, so long texts cost no more per word."""
    end = 0
    while mark := MARK.search(text, end):
        low = mark.start()
        for _ in range(REACH + 1):
            low = max(text.rfind(" ", end, low), text.rfind("\n", end, low), end)
            if low == end:
                break
        words, left = [], REACH
        for word in WORD.finditer(text, low):
            words.append(word)
            end = word.end()
            left = REACH if word.start() <= mark.start() or MARK.search(word[0]) else left - 1
            if not left or len(words) == 200:
                break
        if not words or end <= mark.start():
            end = mark.end()
        if words:
            yield words


def find_spans(texts: list[str], tagger: Tagger) -> list[tuple[list[tuple[int, int, int]], list[tuple[int, int, str]]]]:
    """For each text: the pattern spans, and all spans with the tagger's added where they overlap no other."""
    windows, owners = [], []
    for i, text in enumerate(texts):
        for words in nearby_words(text):
            windows.append(words)
            owners.append(i)
    added: list[list[tuple[int, int, str]]] = [[] for _ in texts]
    for low in range(0, len(windows), 4096):
        part = windows[low:low + 4096]
        for i, words, states in zip(owners[low:], part, tagger.decode([[w[0] for w in x] for x in part]), strict=False):
            begin = None
            for t, state in enumerate([*states, 0]):
                if begin is not None and STATES[state][0] != "I":
                    added[i].append((words[begin].start(), words[t - 1].end(), STATES[states[begin]][2:]))
                    begin = None
                if STATES[state][0] == "B":
                    begin = t
    out = []
    for text, more in zip(texts, added, strict=True):
        base = pattern_spans(text)
        spans, taken = [(a, b, KINDS[k]) for a, b, k in base], sorted((a, b) for a, b, _ in base)
        starts, tops = np.array([a for a, _ in taken]), np.maximum.accumulate([b for _, b in taken] or [0])
        for a, b, kind in more:
            before = int(np.searchsorted(starts, b))
            if not before or tops[before - 1] <= a:
                spans.append((a, b, kind))
        order = {k: i for i, k in enumerate((*KINDS, "secret"))}
        out.append((base, sorted(spans, key=lambda s: (s[0], order[s[2]]))))
    return out


def joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)


def mark_personal_data(docs: DataFrame, ids: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``id, n_email, n_ip, n_card, n_phone, base_spans, spans`` for every row of ``docs``.

    The counts and ``base_spans`` are of the patterns alone; ``spans`` has the
    tagger's too.  Both are texts of kind:start:end in order of start, in code
    points.  Null and empty texts have none; repeated rows are reported each;
    an empty table gives no rows.
    """
    tagger = Tagger(parse_examples())
    kind = "id long, n_email long, n_ip long, n_card long, n_phone long, base_spans string, spans string"
    schema = pa.schema([("id", pa.int64()), *((f"n_{k}", pa.int64()) for k in KINDS), ("base_spans", pa.string()), ("spans", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                found = find_spans([t or "" for t in part.column("text").to_pylist()], tagger)
                counts = [pa.array([sum(s[2] == k for s in base) for base, _ in found], pa.int64()) for k in range(len(KINDS))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").cast(pa.int64()), *counts, pa.array([joined([(a, b, KINDS[k]) for a, b, k in base]) for base, _ in found], pa.string()),
                     pa.array([joined(spans) for _, spans in found], pa.string())], schema=schema)

    return docs.select(F.col(ids).alias("id"), F.col(text).alias("text")).mapInArrow(run, kind)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every span by its kind in brackets, such as [email]; all rows and columns stay, a null text stays null."""
    tagger = Tagger(parse_examples())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = None
        for batch in batches:
            at = batch.schema.get_field_index(text)
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                texts, masked = part.column(at).to_pylist(), []
                for t, (_, spans) in zip(texts, find_spans([t or "" for t in texts], tagger), strict=True):
                    pieces, end = [], 0
                    for a, b, kind in spans:
                        if a >= end:
                            pieces += [t[end:a], f"[{kind}]"]
                        end = max(end, b)
                    masked.append(t if t is None else "".join([*pieces, t[end:]]))
                yield part.set_column(at, part.schema.field(at), pa.array(masked, part.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)
