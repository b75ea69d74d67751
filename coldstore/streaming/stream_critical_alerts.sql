-- When all readings arrive in one batch, an alert is raised at its hour's final count.
select installation_id, hour, city, cabinet_type, total_alarms as alarms_when_raised
from (${vw_alarm_analysis})
where total_alarms > 15
