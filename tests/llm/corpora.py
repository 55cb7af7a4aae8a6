"""Small test corpora. All texts are synthetic."""

import random
import re
import string

from pyspark.sql.functions import create_map, lit

from gaintree.sources.frames import create_local_df

DOCUMENT_DDL = "doc_id bigint, text string, source string"

# Names that the operators use for their intermediate and output columns.
CLASHING_NAMES = (
    "row key digest keep_id group_size kept place lines removed copies rate weight count turn one group class_id"
    " signature fingerprint node _salt _bucket"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents_df(spark, rows):
    """Create a DataFrame from `(doc_id, text)` or `(doc_id, text, source)` rows."""
    return create_local_df(spark, [(*row, "web")[:3] for row in rows], DOCUMENT_DDL)


def with_clashing_columns(df):
    """Add columns that collide with operator column names, a column with a dotted name, and an unhashable map."""
    extra_columns = {
        name: lit(name) for name in [*CLASHING_NAMES, "a.b"] if name not in df.columns
    }
    return df.withColumns(extra_columns | {"tags": create_map(lit("a"), lit(1))})


def random_text(seed, n_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWER)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def assert_no_python_in_plan(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", plan)
