-- Membership intervals: keep register/unregister events that change the state, then pair
-- each register with the next change.
WITH ev AS (
  SELECT DISTINCT ctl_id, subscriber_id, action, ts, gateway
  FROM ws_control WHERE action IN ('register', 'unregister')
), marked AS (
  SELECT *, lag(action) OVER (PARTITION BY subscriber_id ORDER BY ts, ctl_id) AS prev
  FROM ev
), changes AS (
  SELECT *, lead(ts) OVER (PARTITION BY subscriber_id ORDER BY ts, ctl_id) AS next_ts
  FROM marked WHERE action <> coalesce(prev, 'unregister')
)
SELECT subscriber_id, gateway, ts AS start_ts, next_ts AS end_ts
FROM changes WHERE action = 'register'
