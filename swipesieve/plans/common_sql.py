"""Shared SQL fragments for the DuckDB reference queries that define the jobs' expected results.

The queries favour simplicity over performance so that they validate the jobs independently.
"""

from swipesieve.schema import FEATURES, COLUMN_TO_FIELD, TRAINING_END


def render_per_feature(template: str, separator: str = ", ") -> str:
    """Render the template for each feature with its column ``name``, ``field`` name and 1-based ``number``."""
    return separator.join(
        template.format(name=name, field=COLUMN_TO_FIELD[name], number=number)
        for number, name in enumerate(FEATURES, start=1)
    )


FEATURE_LIST = render_per_feature("{name}")
FEATURE_NAMES = "[" + render_per_feature("'{name}'") + "]"
IN_TRAINING_PERIOD = f"occurred_at < TIMESTAMP '{TRAINING_END}'"

INTEGER_PATTERN = "[+-]?[0-9]+"
NUMBER_PATTERN = INTEGER_PATTERN + r"(\.[0-9]+)?([eE][+-]?[0-9]+)?"

CSV_LINES = f"""
split_lines AS (
    SELECT *, [regexp_replace(cell, '^"(.*)"$', '\\1') FOR cell IN string_split(line_text, ',')] AS cells
    FROM csv_lines WHERE line_no > 1
),
checked_lines AS (
    SELECT *, list_position(list_transform(cells, lambda cell, number: cell = '' OR CASE
                  WHEN number < 31 THEN regexp_full_match(cell, '{NUMBER_PATTERN}')
                  ELSE regexp_full_match(cell, '{INTEGER_PATTERN}') AND try_cast(cell AS INT) IS NOT NULL END),
              false) AS bad_cell
    FROM split_lines
),
good_lines AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY file_id, line_no) - 1 AS position, file_id, line_no,
           {render_per_feature("try_cast(cells[{number}] AS DOUBLE) AS {name}")}, try_cast(cells[31] AS INT) AS class_label
    FROM checked_lines WHERE len(cells) = 31 AND bad_cell IS NULL
)"""


def json_number(field: str) -> str:
    """Return SQL that extracts a field of the JSON object ``doc`` as a double, or NULL if it is not numeric."""
    return f"if(json_type(doc, '{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), (doc ->> '{field}')::DOUBLE, NULL)"


LANDING_RECORDS = f"""
documents_by_line AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(line_text) AND ltrim(line_text) LIKE '{{%' THEN line_text::JSON END AS doc
    FROM landing_lines
),
keyed_lines AS MATERIALIZED (
    SELECT *, CASE WHEN json_type(doc, 'transaction_id') LIKE '%BIGINT'
                   THEN try_cast(doc ->> 'transaction_id' AS BIGINT) END AS transaction_id
    FROM documents_by_line
),
records AS (
    SELECT *, {render_per_feature(json_number("{field}") + " AS {name}")},
           CASE WHEN json_type(doc, 'Class') LIKE '%BIGINT' THEN try_cast(doc ->> 'Class' AS INT) END AS class_label
    FROM keyed_lines WHERE transaction_id IS NOT NULL
)"""

FEATURE_CELLS = f"""
cells AS (
    SELECT transaction_id, occurred_at, class_label,
           unnest({FEATURE_NAMES}) AS feature, unnest([{FEATURE_LIST}]) AS value
    FROM card_transactions
)"""

LATEST_UPDATES = """
SELECT * FROM feature_updates WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_no DESC, arrived_at DESC, update_id DESC) = 1"""


def feature_snapshot_sql(batch_filter: str = "true") -> str:
    """Return SQL for the feature table after applying the updates that match ``batch_filter``."""
    return f"""
    SELECT transaction_id, {FEATURE_LIST}
    FROM (SELECT * FROM card_transactions
          UNION ALL BY NAME SELECT * FROM feature_updates WHERE transaction_id IS NOT NULL AND {batch_filter})
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY batch_no DESC NULLS LAST, arrived_at DESC, update_id DESC) = 1"""


def latest_version_sql(stage: str) -> str:
    """Return a scalar subquery for the fraud model's latest version in ``stage``."""
    return f"(SELECT max(model_version) FROM model_versions WHERE model_name = 'fraud_model' AND stage = '{stage}')"


PRODUCTION_ONLY = f"model_version = {latest_version_sql('Production')}"


def scoring_ctes(source_query: str, version_filter: str = PRODUCTION_ONLY) -> str:
    """For ``WITH RECURSIVE``: ``walk`` has every node that a row visits, ``scored`` every row under every version."""
    return f"""
    subjects AS MATERIALIZED (SELECT row_number() OVER () AS subject, * FROM ({source_query})),
    models AS MATERIALIZED (SELECT * FROM model_versions WHERE model_name = 'fraud_model' AND {version_filter}),
    fills AS MATERIALIZED (SELECT model_version, unnest(inputs, recursive := true) FROM models),
    tree_nodes AS MATERIALIZED (
        SELECT * FROM (SELECT model_version, unnest(nodes, recursive := true) FROM models)
        LEFT JOIN fills USING (model_version, feature)
    ),
    given AS MATERIALIZED (
        SELECT subject, unnest({FEATURE_NAMES}) AS feature, unnest([{FEATURE_LIST}]) AS value FROM subjects
    ),
    walk AS (
        SELECT subject, model_version, tree_no, node_no FROM subjects JOIN tree_nodes ON node_no = 1
        UNION ALL
        SELECT subject, model_version, tree_no,
               2 * node_no + if(if(value IS NULL OR isnan(value), fill_value, value) < threshold, 0, 1)
        FROM walk JOIN tree_nodes USING (model_version, tree_no, node_no) JOIN given USING (subject, feature)
    ),
    leaves AS (
        SELECT subject, model_version, tree_no, node_value
        FROM walk JOIN tree_nodes USING (model_version, tree_no, node_no) WHERE feature IS NULL
    ),
    scored AS (
        SELECT subjects.*, model_version, run_id, base_margin, base_margin + total AS margin,
               1 / (1 + exp(-margin)) AS score, (margin > 0)::DOUBLE AS prediction
        FROM (SELECT subject, model_version, sum(node_value) AS total FROM leaves GROUP BY ALL)
        JOIN subjects USING (subject) JOIN models USING (model_version)
    )"""
