"""DuckDB SQL for the expected results of the support queries, excluding output that depends on wording."""

from millrace.jobs.expected_sql import filled


def _known(name: str) -> str:
    return f"CASE WHEN {filled(name)} THEN {name} ELSE 'unknown' END"


RISK_PROMPT_BLOCKS = f"""
    SELECT action_id,
           concat_ws(chr(10),
               'Customer Tenure: ' || {_known("context.tenure")},
               'Account Type: ' || {_known("context.account_type")},
               'Recent SIM Swap: ' || {_known("context.sim_swap")},
               'Device Change: ' || {_known("context.device_change")},
               'Location Change: ' || {_known("context.location_change")},
               'Time of Activity: ' || {_known("context.time_of_activity")},
               'Past Fraud History: ' || {_known("context.past_fraud")}) AS context_block,
           {_known("transaction_text")} AS transaction_block
    FROM account_actions
"""

FILLED_TEXTS = f"""
    SELECT DISTINCT message_id, style, CASE WHEN style = 'system' THEN 'system,user' ELSE 'user' END AS roles,
           CASE WHEN style IN ('zero_shot', 'few_shot', 'system') THEN customer_message ELSE concat_ws(chr(10),
               'Plan: ' || {_known("plan_name")},
               'Location: ' || {_known("town")},
               'Device Type: ' || {_known("device")},
               'Network Status: ' || {_known("network_status")},
               'Recent Complaints: ' || {_known("recent_complaints")},
               'Message: ' || customer_message) END AS filled_text
    FROM support_messages,
         unnest(['zero_shot', 'few_shot', 'system', 'contextual', 'role', 'step_by_step']) styles(style)
    WHERE {filled("customer_message")}
"""

REQUEST_STATUSES = """
    SELECT DISTINCT message_id, template_name,
           CASE WHEN coalesce(customer_message, '') = '' THEN 'no_prompt'
                WHEN template_name = 'broken' THEN 'invalid_json' ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN customer_message END AS sent_content
    FROM support_messages, unnest(['chat', 'broken']) templates(template_name)
"""

ECHOED_ANSWERS = f"""
    SELECT DISTINCT message_id,
           CASE WHEN NOT {filled("customer_message")} THEN 'blank'
                WHEN length(customer_message) > 2000 THEN 'failed' ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN 'Re: ' || customer_message END AS answer
    FROM support_messages
"""

STREAMED_ANSWERS = f"""
    SELECT message_id, status,
           CASE status WHEN 'ok' THEN reply WHEN 'cut' THEN left(reply, 1600) WHEN 'broken' THEN left(reply, 16) END
               AS reply_text,
           ceil(length(reply_text) / 16)::int AS pieces,
           CASE status WHEN 'ok' THEN 'stop' WHEN 'cut' THEN 'length' END AS finish_reason
    FROM (
        SELECT DISTINCT message_id, 'Re: ' || customer_message AS reply,
               CASE WHEN NOT {filled("customer_message")} THEN 'blank' WHEN length(reply) > 1600 THEN 'cut'
                    WHEN contains(reply, '$') THEN 'broken' ELSE 'ok' END AS status
        FROM support_messages
    )
"""

TEMPLATED_REPLIES = """
    SELECT DISTINCT message_id,
           CASE WHEN coalesce(customer_message, '') = '' THEN 'no_prompt'
                WHEN length(customer_message) > 2000 THEN 'http_error'
                WHEN contains(customer_message, '$') THEN 'unreadable' ELSE 'ok' END AS status,
           CASE status WHEN 'no_prompt' THEN NULL WHEN 'http_error' THEN 413 ELSE 200 END AS http_status,
           CASE WHEN status = 'ok' THEN customer_message END AS answer
    FROM support_messages
"""
