WITH weeks AS (
    SELECT tenant_id, coalesce(owner_id, '') AS owner_id, date_trunc('week', utc(occurred_at))::DATE AS week_start,
           count(*) AS n_engagements,
           count(*) FILTER (engagement_type = 'CALL') AS n_calls,
           count(*) FILTER (engagement_type = 'EMAIL') AS n_emails,
           count(*) FILTER (engagement_type = 'MEETING') AS n_meetings
    FROM live_engagements
    WHERE occurred_at IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT w.tenant_id, owner_id, week_start, o.properties ->> 'email' AS owner_email,
       n_engagements, n_calls, n_emails, n_meetings,
       (SELECT sum(n_engagements) FROM weeks x
        WHERE x.tenant_id = w.tenant_id AND x.owner_id = w.owner_id
          AND x.week_start BETWEEN w.week_start - 21 AND w.week_start)::BIGINT AS n_last_4_weeks
FROM weeks w
LEFT JOIN current_rows o ON o.resource = 'owners' AND o.tenant_id = w.tenant_id AND o.id = w.owner_id
