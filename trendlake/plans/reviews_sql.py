"""DuckDB statements stating what the request, approval and task-log jobs return.

The approval statements fold each collection's decisions one by one with a recursive query,
an independent check of the epoch arithmetic the Spark replay uses.
"""

from __future__ import annotations

from trendlake.operators.events import NO_TEXT_MESSAGE
from trendlake.operators.rules import NATURAL_MATERIALS, SYNTHETIC_MATERIALS
from trendlake.plans.layers_sql import SILVER_INVENTORY, SILVER_SALES_HISTORY

_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def first_number(c: str) -> str:
    return rf"TRY_CAST(regexp_extract({c}, '[0-9]+(\.[0-9]+)?', 0) AS DOUBLE)"


def _ratio(d: str, i: str) -> str:
    return (
        f"(CASE WHEN {d} IS NULL OR {i} IS NULL THEN NULL WHEN {i} = 0 THEN 'Infinity'::DOUBLE "
        f"ELSE printf('%.2f', {d}::DOUBLE / {i}::DOUBLE)::DOUBLE END)"
    )


def _band(r: str) -> str:
    return (f"(CASE WHEN {r} IS NULL THEN NULL WHEN {r} >= 2 THEN 'high' "
            f"WHEN {r} >= 1 THEN 'moderate' ELSE 'low' END)")


def _quoted(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


def _class(m: str) -> str:
    key = f"lower({strip(f'coalesce({m}, {chr(39)}{chr(39)})')})"
    return (f"(CASE WHEN {key} IN ({_quoted(SYNTHETIC_MATERIALS)}) THEN 'synthetic' "
            f"WHEN {key} IN ({_quoted(NATURAL_MATERIALS)}) THEN 'natural' ELSE 'unclassified' END)")


def _join(c: str) -> str:
    return f"coalesce(array_to_string({c}, ', '), '')"


EXTRACT_FIRST_NUMBER = f"""
SELECT request_id, {first_number('forecast_summary')} AS forecast_units,
  {first_number('inventory_summary')} AS inventory_units
FROM agent_requests WHERE agent = 'buyer'
"""

SUPPLY_RISK = f"""
SELECT request_id, concept, demand_units, inventory_units, ratio, {_band('ratio')} AS risk_band FROM (
  SELECT *, {_ratio('demand_units', 'inventory_units')} AS ratio FROM (
    SELECT request_id, concept, {first_number('forecast_summary')} AS demand_units,
      {first_number('inventory_summary')} AS inventory_units
    FROM agent_requests WHERE agent = 'buyer'))
"""

CLASSIFY_MATERIALS = f"""
SELECT request_id, position::INTEGER AS position, material, {_class('material')} AS material_class FROM (
  SELECT request_id, generate_subscripts(materials, 1) - 1 AS position, unnest(materials) AS material
  FROM agent_requests WHERE agent = 'sustainability')
"""

MATERIAL_ASSESSMENT = f"""
SELECT request_id, concept,
  CASE WHEN materials IS NULL OR len(materials) = 0 THEN 'missing_materials' ELSE 'ok' END AS status,
  CASE WHEN len(materials) > 0 THEN len(list_filter(materials, lambda m: {_class('m')} = 'synthetic')) END::INTEGER AS synthetic_count,
  CASE WHEN len(materials) > 0 THEN len(list_filter(materials, lambda m: {_class('m')} = 'natural')) END::INTEGER AS natural_count,
  CASE WHEN len(materials) > 0 THEN len(list_filter(materials, lambda m: {_class('m')} = 'unclassified')) END::INTEGER AS unclassified_count,
  CASE WHEN target_markets IS NULL OR len(target_markets) = 0 THEN 'not specified'
       ELSE {_join('target_markets')} END AS markets
FROM agent_requests WHERE agent = 'sustainability'
"""

_BRIEF = strip("coalesce(brief, '')")
_BRIEF_STATUS = (f"(CASE WHEN {_BRIEF} = '' THEN 'missing' WHEN length({_BRIEF}) < 15 THEN 'short' "
                 f"ELSE 'ok' END)")

VALIDATE_BRIEF = f"""
SELECT request_id, {_BRIEF_STATUS} AS brief_status, nullif({_BRIEF}, '') AS brief_clean
FROM agent_requests WHERE agent = 'trend'
"""

_CONCEPT = strip("coalesce(concept, '')")
_AUDIENCE = strip("coalesce(target_audience, '')")
_STORY_STATUS = (f"(CASE WHEN {_CONCEPT} = '' THEN 'missing_concept' WHEN {_AUDIENCE} = '' "
                 f"THEN 'missing_audience' ELSE 'ok' END)")

VALIDATE_STORY_INPUT = f"""
SELECT request_id, {_STORY_STATUS} AS status, nullif({_CONCEPT}, '') AS concept_clean,
  nullif({_AUDIENCE}, '') AS audience_clean
FROM agent_requests WHERE agent = 'storytelling'
"""

_BUYER_RATIO = _ratio(first_number("forecast_summary"), first_number("inventory_summary"))

REQUEST_TRIAGE = f"""
SELECT request_id, agent, CASE
  WHEN agent = 'trend' THEN {_BRIEF_STATUS}
  WHEN agent = 'storytelling' THEN {_STORY_STATUS}
  WHEN agent = 'sustainability' THEN
    CASE WHEN materials IS NULL OR len(materials) = 0 THEN 'missing_materials' ELSE 'ok' END
  WHEN agent = 'buyer' THEN coalesce({_band(_BUYER_RATIO)}, 'no_figures')
  ELSE 'unknown_agent' END AS status
FROM agent_requests
"""

_NL = "chr(10)"

PROMPT_BUYER = f"""
SELECT request_id, 'Concept: ' || coalesce(concept, '') || {_NL} ||
  'Demand forecast summary: ' || coalesce(forecast_summary, '') || {_NL} ||
  'Inventory and supply summary: ' || coalesce(inventory_summary, '') || {_NL} AS prompt
FROM agent_requests WHERE agent = 'buyer'
"""

PROMPT_STORYTELLING = f"""
SELECT request_id, 'Concept: ' || coalesce(concept, '') || {_NL} ||
  'Target audience: ' || coalesce(target_audience, '') || {_NL} AS prompt
FROM agent_requests WHERE agent = 'storytelling'
"""

PROMPT_SUSTAINABILITY = f"""
SELECT request_id, 'Concept: ' || coalesce(concept, '') || {_NL} ||
  'Materials: ' || {_join('materials')} || {_NL} ||
  'Target markets: ' || {_join('target_markets')} || {_NL} AS prompt
FROM agent_requests WHERE agent = 'sustainability'
"""

SKU_SUPPLY_RISK = f"""
SELECT sku, demand_units, inventory_units, ratio, {_band('ratio')} AS risk_band FROM (
  SELECT *, {_ratio('demand_units', 'inventory_units')} AS ratio FROM (
    SELECT s.sku, s.demand_units, coalesce(i.stock, 0)::BIGINT AS inventory_units
    FROM (SELECT sku, sum(units_sold)::BIGINT AS demand_units FROM ({SILVER_SALES_HISTORY})
          WHERE sale_date >= DATE '2000-01-01' GROUP BY sku) s
    LEFT JOIN (SELECT sku, sum(quantity_on_hand)::BIGINT AS stock FROM ({SILVER_INVENTORY})
               GROUP BY sku) i ON s.sku = i.sku))
"""

_STAGE_NAME = """(CASE {s} WHEN 0 THEN 'awaiting_designer_submission' WHEN 1 THEN 'buyer_review'
  WHEN 2 THEN 'sustainability_review' WHEN 3 THEN 'marketing_review' WHEN 4 THEN 'export' END)"""

_FOLD = """
WITH RECURSIVE d AS (
  SELECT DISTINCT ON (decision_id) decision_id, collection_id, decided_at, decision_type
  FROM decisions ORDER BY decision_id),
o AS (SELECT *, row_number() OVER (PARTITION BY collection_id ORDER BY decided_at, decision_id) AS rn
      FROM d),
f AS (
  SELECT collection_id, rn, decision_id, decided_at, decision_type, 0 AS stage_before,
    CASE WHEN decision_type = 'approve' THEN 1 ELSE 0 END AS stage_after
  FROM o WHERE rn = 1
  UNION ALL
  SELECT o.collection_id, o.rn, o.decision_id, o.decided_at, o.decision_type, f.stage_after,
    CASE WHEN f.stage_after = 4 THEN 4 WHEN o.decision_type = 'approve' THEN f.stage_after + 1
         WHEN o.decision_type = 'escalate' THEN 0 ELSE f.stage_after END
  FROM f JOIN o ON o.collection_id = f.collection_id AND o.rn = f.rn + 1)
"""

APPROVAL_STAGE_TIMELINE = _FOLD + """
SELECT decision_id, collection_id, timezone('UTC', decided_at) AS decided_at, decision_type,
  stage_before::INTEGER AS stage_before, stage_after::INTEGER AS stage_after FROM f
"""

APPROVAL_STAGE = _FOLD + f"""
SELECT collection_id, arg_max(stage_after, rn)::INTEGER AS stage,
  {_STAGE_NAME.format(s='arg_max(stage_after, rn)')} AS stage_name,
  count(*)::BIGINT AS decisions, timezone('UTC', max(decided_at)) AS last_decided_at
FROM f GROUP BY collection_id
"""

APPROVAL_STAGE_ENTRIES = _FOLD + f"""
, e AS (
  SELECT collection_id, 0 AS stage, min(decided_at) AS entered_at FROM f GROUP BY collection_id
  UNION ALL
  SELECT collection_id, stage_after, decided_at FROM f WHERE stage_after <> stage_before)
SELECT collection_id, stage::INTEGER AS stage, {_STAGE_NAME.format(s='stage')} AS stage_name,
  count(*)::BIGINT AS times_entered, timezone('UTC', min(entered_at)) AS first_entered_at,
  timezone('UTC', max(entered_at)) AS last_entered_at
FROM e GROUP BY collection_id, stage
"""

APPROVAL_STAGE_SUMMARY = f"""
WITH s AS ({APPROVAL_STAGE})
SELECT g.stage::INTEGER AS stage, {_STAGE_NAME.format(s='g.stage')} AS stage_name,
  (SELECT count(*) FROM s WHERE s.stage = g.stage)::BIGINT AS collections
FROM range(5) g(stage)
"""

_EVENT_TYPE = ('{"result": {"contextId": "VARCHAR", "status": {"message": {"parts": [{"kind": "VARCHAR", '
               '"data": {"type": "VARCHAR", "status_text": "VARCHAR", "data": {"content": {"parts": '
               '[{"text": "VARCHAR"}]}}}}]}}}}')

_PARTS = "list_filter(coalesce(e.result.status.message.parts, []), lambda p: p.kind = 'data')"

_PROGRESS = f"list_filter({_PARTS}, lambda p: p.data.type = 'agent_progress_update')[1].data.status_text"

_CHUNK = strip("regexp_replace(coalesce(t.text, ''), '«[^»]*»', '', 'g')")
_PART_TEXT = (f"coalesce(array_to_string(list_filter(list_transform(coalesce(p.data.data.content.parts, []), "
              f"lambda t: {_CHUNK}), lambda s: s <> ''), chr(10) || chr(10)), '')")
_LLM = (f"list_filter(list_transform(list_filter({_PARTS}, lambda p: p.data.type = 'llm_response'), "
        f"lambda p: {_PART_TEXT}), lambda s: s <> '')[1]")

PARSED_EVENTS = f"""
SELECT task_id, seq, event_name, valid, e.result.contextId AS context_id, {_PROGRESS} AS progress,
  {_LLM} AS llm_text
FROM (SELECT task_id, seq, event_name, json_valid(data) AS valid,
        CASE WHEN json_valid(data) THEN from_json(data, '{_EVENT_TYPE}') END AS e
      FROM task_events)
"""

EVENT_PROGRESS = f"SELECT task_id, seq, context_id, progress FROM ({PARSED_EVENTS}) WHERE valid"

EVENT_LLM_TEXT = f"SELECT task_id, seq, llm_text FROM ({PARSED_EVENTS}) WHERE valid"

_INCLUDED = f"""
SELECT p.*, f.fs IS NOT NULL AS has_final, valid AND (f.fs IS NULL OR p.seq <= f.fs) AS inc
FROM ({PARSED_EVENTS}) p LEFT JOIN (
  SELECT task_id, min(seq) AS fs FROM ({PARSED_EVENTS})
  WHERE valid AND event_name = 'final_response' GROUP BY task_id) f USING (task_id)
"""

TASK_FINAL_ANSWER = f"""
SELECT task_id,
  arg_max(context_id, seq) FILTER (WHERE inc AND context_id <> '') AS context_id,
  {strip(f"regexp_replace(coalesce(arg_max(llm_text, seq) FILTER (WHERE inc AND llm_text IS NOT NULL), '{NO_TEXT_MESSAGE}'), '[«»]+', '', 'g')")} AS final_text,
  arg_max(progress, seq) FILTER (WHERE inc AND progress <> '') AS last_progress,
  (count(*) FILTER (WHERE inc))::BIGINT AS events_used,
  bool_or(has_final) AS has_final
FROM ({_INCLUDED}) GROUP BY task_id
"""

TASK_PROGRESS_TIMELINE = f"""
SELECT task_id, seq, (row_number() OVER (PARTITION BY task_id ORDER BY seq))::INTEGER AS step, progress
FROM ({_INCLUDED}) WHERE inc AND progress <> ''
"""

_NAMED = "SELECT * FROM artifacts WHERE filename IS NOT NULL AND filename <> ''"

NEW_ARTIFACTS = f"""
SELECT context_id, filename, turn, content_type FROM (
  SELECT *, row_number() OVER (PARTITION BY context_id, filename ORDER BY turn) AS rn FROM ({_NAMED}))
WHERE rn = 1
"""

_CT = "coalesce(content_type, 'application/octet-stream')"
_TEXTUAL = f"(({_CT} LIKE 'text/%' OR contains({_CT}, 'json')) AND try(decode(content)) IS NOT NULL)"
_KIND = (f"(CASE WHEN {_TEXTUAL} AND (contains({_CT}, 'markdown') OR ends_with(filename, '.md')) "
         f"THEN 'markdown' WHEN {_TEXTUAL} THEN 'text' ELSE 'binary' END)")

ARTIFACT_KIND = f"""
SELECT context_id, turn, filename, {_CT} AS content_type, {_KIND} AS kind,
  CASE WHEN {_TEXTUAL} THEN decode(content) END AS text_content
FROM ({_NAMED})
"""

ARTIFACT_RENDER_BATCH = f"""
SELECT context_id, filename, turn, {_KIND} AS kind,
  CASE WHEN {_TEXTUAL} THEN try(decode(content)) END AS text_content,
  octet_length(content)::BIGINT AS size_bytes
FROM (SELECT *, row_number() OVER (PARTITION BY context_id, filename ORDER BY turn) AS rn FROM ({_NAMED}))
WHERE rn = 1
"""

TASK_LOG_DIGEST = f"""
WITH a AS ({TASK_FINAL_ANSWER}), r AS ({ARTIFACT_RENDER_BATCH}),
u AS (
  SELECT context_id, 1 AS t, CASE WHEN final_text <> '' AND final_text <> '{NO_TEXT_MESSAGE}' THEN 1 ELSE 0 END AS a,
    0 AS m, 0 AS x, 0 AS b FROM a
  UNION ALL
  SELECT context_id, 0, 0, (kind = 'markdown')::INT, (kind = 'text')::INT, (kind = 'binary')::INT FROM r
  UNION ALL
  SELECT context_id, 0, 0, 0, 0, 0 FROM artifacts)
SELECT context_id, sum(t)::BIGINT AS tasks, sum(a)::BIGINT AS answered, sum(m)::BIGINT AS markdown_files,
  sum(x)::BIGINT AS text_files, sum(b)::BIGINT AS binary_files
FROM u GROUP BY context_id
"""

DECLARED = {
    "extract_first_number": EXTRACT_FIRST_NUMBER,
    "supply_risk": SUPPLY_RISK,
    "classify_materials": CLASSIFY_MATERIALS,
    "material_assessment": MATERIAL_ASSESSMENT,
    "validate_brief": VALIDATE_BRIEF,
    "validate_story_input": VALIDATE_STORY_INPUT,
    "request_triage": REQUEST_TRIAGE,
    "prompt_buyer": PROMPT_BUYER,
    "prompt_storytelling": PROMPT_STORYTELLING,
    "prompt_sustainability": PROMPT_SUSTAINABILITY,
    "sku_supply_risk": SKU_SUPPLY_RISK,
    "approval_stage": APPROVAL_STAGE,
    "approval_stage_timeline": APPROVAL_STAGE_TIMELINE,
    "approval_stage_summary": APPROVAL_STAGE_SUMMARY,
    "approval_stage_entries": APPROVAL_STAGE_ENTRIES,
    "event_progress": EVENT_PROGRESS,
    "event_llm_text": EVENT_LLM_TEXT,
    "task_final_answer": TASK_FINAL_ANSWER,
    "task_progress_timeline": TASK_PROGRESS_TIMELINE,
    "new_artifacts": NEW_ARTIFACTS,
    "artifact_kind": ARTIFACT_KIND,
    "artifact_render_batch": ARTIFACT_RENDER_BATCH,
    "task_log_digest": TASK_LOG_DIGEST,
}
