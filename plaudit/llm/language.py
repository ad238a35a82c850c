"""Language identification by cross-parsing against labelled text.

For each language, a suffix automaton of labelled sample text answers how far a
string can be followed before it leaves everything seen in that language.  A
text is cut greedily into such longest matches; the language whose sample needs
the fewest phrases, relative to the number that its own text usually needs, is
the prediction.
"""

from __future__ import annotations

import re
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.llm.vocabulary import Memo, bound_batches, once_per_worker, ship

#: Learning sample: so many snippets of so many characters per language.
SNIPPETS, SNIPPET_CHARS = 64, 800
#: The share of snippets that measures a language's usual phrase count instead.
MEASURED = 4
UNDETERMINED = "und"
#: Letter runs whose phrase counts a worker keeps.
RUN_LIMIT = 100_000

_LETTERS = re.compile(r"[^\W\d_]+")
_FIELD = 32  # bits of a phrase count inside a packed integer


def held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """True for the fixed fifth of documents that no model may learn from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0


def suffix_automaton(text: str) -> dict:
    """The root state; a state maps a character to the next state.

    Following a string from the root succeeds exactly when ``text`` contains it.
    """
    states, links, lengths, last = [{}], [-1], [0], 0
    for char in text:
        new = len(states)
        states.append({})
        links.append(0)
        lengths.append(lengths[last] + 1)
        at = last
        while at >= 0 and char not in states[at]:
            states[at][char] = new
            at = links[at]
        if at >= 0:
            old = states[at][char]
            if lengths[old] == lengths[at] + 1:
                links[new] = old
            else:
                copy = len(states)
                states.append(dict(states[old]))
                links.append(links[old])
                lengths.append(lengths[at] + 1)
                while at >= 0 and states[at].get(char) == old:
                    states[at][char] = copy
                    at = links[at]
                links[old] = links[new] = copy
        last = new
    for state in states:
        for char, number in state.items():
            state[char] = states[number]
    return states[0]


def phrases(root: dict, text: str) -> int:
    """How many longest matches cover ``text``; an unseen character is one by itself."""
    count, state = 0, root
    for char in text:
        following = state.get(char)
        if following is None:
            count += state is not root
            following = root.get(char)
            if following is None:
                count += 1
                following = root
        state = following
    return count + (state is not root)


def letter_runs(text: str) -> list[str]:
    """Lower-case runs of letters; the pattern lets signs such as a half through."""
    return _LETTERS.findall(text.lower())


def has_letter(run: str) -> bool:
    return run.isalpha() or any(map(str.isalpha, run))


def words(text: str) -> list[str]:
    """Lower-case words, each with a space on both sides."""
    return [f" {run} " for run in letter_runs(text) if has_letter(run)]


class LanguageModel:
    """Phrase counts of texts under each language's sample."""

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        self.roots, self.usual = [], []
        for language in self.languages:
            snippets = samples[language]
            learned = [s for i, s in enumerate(snippets) if i % MEASURED or len(snippets) < MEASURED]
            measured = snippets[::MEASURED]
            root = suffix_automaton(" " + "".join(word[1:] for s in learned for word in words(s)))
            own = [word for s in measured for word in words(s)]
            self.roots.append(root)
            self.usual.append(
                max(1, sum(phrases(root, word) for word in own)) / max(1, sum(map(len, own)))
            )
        # By letter run, so that a word counts once however it is capitalized or punctuated.
        self.runs = Memo(self._packed, limit=RUN_LIMIT)

    def _packed(self, run: str) -> int:
        """Phrase counts of one letter run, one bit field per language, letters in the first."""
        if not has_letter(run):
            return 0
        packed, word = len(run), f" {run} "
        for i, root in enumerate(self.roots, 1):
            packed += phrases(root, word) << _FIELD * i
        return packed

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its score; see :func:`identified_language`."""
        total = sum(map(self.runs.__getitem__, letter_runs(text or "")))
        mask = (1 << _FIELD) - 1
        if not total & mask or not self.languages:
            return UNDETERMINED, 0.0
        needed = sorted(
            ((total >> _FIELD * i & mask) / usual, language)
            for i, (language, usual) in enumerate(zip(self.languages, self.usual), 1)
        )
        if len(needed) == 1:
            return needed[0][1], 1.0
        return needed[0][1], needed[1][0] / (needed[0][0] + needed[1][0])


def learning_sample(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, list[str]]:
    """At most ``SNIPPETS`` snippets of different texts per non-null language.

    Texts are dealt to buckets by hash and each bucket keeps one, so copies of
    a text count once and tasks combine their rows before any shuffle.
    """
    text, digest = F.col(text_col), F.xxhash64(text_col)
    start = F.pmod(digest, F.greatest(F.length(text) - SNIPPET_CHARS, F.lit(1))).cast("int") + 1
    rows = (
        docs.where(F.col(lang_col).isNotNull() & text.rlike(r"\p{L}"))
        .groupBy(F.col(lang_col).alias("lang"), F.pmod(digest, F.lit(SNIPPETS)).alias("bucket"))
        .agg(F.min(F.struct(digest.alias("digest"), text.substr(start, F.lit(SNIPPET_CHARS)).alias("snippet"))).alias("kept"))
        .select("lang", "bucket", "kept.snippet")
        .collect()
    )
    samples: dict[str, list[str]] = {}
    for row in sorted(rows):
        samples.setdefault(row.lang, []).append(row.snippet)
    return samples


def identified_language(learn_from: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Column:
    """A column ``struct<lang_pred, score>`` for ``text_col``, learned from labelled rows.

    ``score`` is 0.5 when the two best languages tie and nears 1 with their
    distance.  Texts that are null or have no letter get ``und`` and 0.
    """
    spark, key = learn_from.sparkSession, uuid.uuid4().hex
    bound_batches(spark)
    samples = ship(spark, learning_sample(learn_from, text_col, lang_col))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        model = once_per_worker(key, lambda: LanguageModel(samples.value))
        return pd.DataFrame([model.predict(text) for text in texts], columns=["lang_pred", "score"])

    # Spark would otherwise repeat the prediction for every filter and column that uses it.
    return predict.asNondeterministic()(F.col(text_col))


def identify_languages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Per document: ``held_out``, ``lang_pred`` and ``score``.

    Learns from the labelled documents outside the held-out fifth.  Without any
    such document every prediction is ``und``.  Repeated rows are predicted
    each, an empty table gives an empty result, other columns are ignored.
    """
    found = identified_language(docs.where(~held_out(id_col)), text_col, lang_col)
    return docs.select(id_col, held_out(id_col).alias("held_out"), found.alias("found")).select(
        id_col, "held_out", "found.*"
    )
