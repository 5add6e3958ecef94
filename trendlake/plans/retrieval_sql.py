"""DuckDB statements stating what the retrieval jobs return.

The exact ranking scores every (brief, document) pair by brute force, which is what the
Spark job avoids doing with a join.
"""

from __future__ import annotations

from trendlake.plans.layers_sql import gold_trend_documents
from trendlake.plans.reviews_sql import VALIDATE_BRIEF

_WORD = r"[\p{L}\p{Nd}]+"


def _terms(rel: str, key: str, text: str) -> str:
    return f"""
SELECT {key}, w, count(*)::DOUBLE AS tf FROM (
  SELECT {key}, lower(unnest(regexp_extract_all(coalesce({text}, ''), '{_WORD}'))) AS w FROM {rel})
GROUP BY ALL"""


def topk(k: int = 3) -> str:
    return f"""
WITH docs AS ({gold_trend_documents()}),
q AS (SELECT request_id, brief_clean FROM ({VALIDATE_BRIEF}) WHERE brief_status <> 'missing'),
dt AS ({_terms('docs', 'document_id, document_text', 'document_text')}),
qt AS ({_terms('q', 'request_id', 'brief_clean')}),
dn AS (SELECT document_id, document_text, sqrt(sum(tf * tf)) AS norm FROM dt GROUP BY ALL),
qn AS (SELECT request_id, sqrt(sum(tf * tf)) AS norm FROM qt GROUP BY ALL),
dots AS (SELECT qt.request_id, dt.document_id, dt.document_text, sum(qt.tf * dt.tf) AS dot
         FROM qt JOIN dt USING (w) GROUP BY ALL),
pairs AS (
  SELECT q.request_id, d.document_id, d.document_text,
    CASE WHEN coalesce(qn.norm, 0) * coalesce(dn.norm, 0) > 0
         THEN coalesce(dots.dot, 0) / (qn.norm * dn.norm) ELSE 0.0 END AS score
  FROM q CROSS JOIN docs d
  LEFT JOIN qn ON qn.request_id = q.request_id
  LEFT JOIN dn ON dn.document_id = d.document_id AND dn.document_text = d.document_text
  LEFT JOIN dots ON dots.request_id = q.request_id AND dots.document_id = d.document_id
                 AND dots.document_text = d.document_text),
ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id
             ORDER BY round(score, 9) DESC, document_id, document_text) AS rank FROM pairs)
SELECT request_id, rank::INTEGER AS rank, document_id, document_text, score FROM ranked WHERE rank <= {k}
"""


TREND_RETRIEVAL_TOPK = topk()

PROMPT_TREND = f"""
WITH r AS ({TREND_RETRIEVAL_TOPK}),
s AS (SELECT request_id, string_agg(document_text, chr(10) ORDER BY rank) AS texts FROM r GROUP BY request_id)
SELECT a.request_id, 'Brief: ' || coalesce(a.brief, '') || chr(10) || 'Relevant trend signals:' || chr(10) ||
  CASE WHEN s.texts IS NULL THEN 'No prior signals retrieved.' ELSE s.texts END || chr(10) AS prompt
FROM agent_requests a LEFT JOIN s USING (request_id) WHERE a.agent = 'trend'
"""

_PREVIOUS = "(SELECT * FROM trend_signals_raw WHERE ingested_at < (SELECT max(ingested_at) FROM trend_signals_raw))"

EMBEDDING_SYNC = f"""
WITH p AS (SELECT document_id, list_sort(list(document_text)) AS t FROM ({gold_trend_documents(_PREVIOUS)}) GROUP BY 1),
c AS (SELECT document_id, list_sort(list(document_text)) AS t FROM ({gold_trend_documents()}) GROUP BY 1)
SELECT coalesce(p.document_id, c.document_id) AS document_id,
  CASE WHEN p.document_id IS NULL THEN 'insert' WHEN c.document_id IS NULL THEN 'delete'
       WHEN p.t <> c.t THEN 'update' ELSE 'unchanged' END AS change,
  (p.document_id IS NULL OR (c.document_id IS NOT NULL AND p.t <> c.t)) AS needs_embedding
FROM p FULL OUTER JOIN c ON p.document_id = c.document_id
"""

DECLARED = {
    "trend_retrieval_topk": TREND_RETRIEVAL_TOPK,
    "prompt_trend": PROMPT_TREND,
    "embedding_sync": EMBEDDING_SYNC,
}
