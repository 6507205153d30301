"""DuckDB reference query for the stored forest's feature importances."""

FEATURE_IMPORTANCES = """
WITH nodes AS (
    SELECT *, 2 * legit_weight * fraud_weight / (legit_weight + fraud_weight) AS impurity
    FROM forest_nodes
), credits AS (
    SELECT parent.tree_id, parent.feature, parent.impurity - l.impurity - r.impurity AS credit,
           sum(credit) OVER (PARTITION BY parent.tree_id) AS tree_total
    FROM nodes AS parent
    JOIN nodes AS l ON l.tree_id = parent.tree_id AND l.node_no = parent.left_no
    JOIN nodes AS r ON r.tree_id = parent.tree_id AND r.node_no = parent.right_no
    QUALIFY tree_total > 0
), importances AS (
    SELECT feature,
           coalesce(sum(credit / tree_total) / (SELECT count(DISTINCT tree_id) FROM credits), 0)
               AS importance
    FROM forest_features LEFT JOIN credits USING (feature)
    GROUP BY feature
)
SELECT feature, row_number() OVER (ORDER BY importance DESC, feature)::INT AS feature_rank,
       importance
FROM importances
QUALIFY feature_rank <= 15
"""
