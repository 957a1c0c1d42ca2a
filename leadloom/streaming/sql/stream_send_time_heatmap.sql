with each_once as (select distinct * from message_log)
select * exclude (hour_label, time_order)
from (with message_log as (from each_once) from $send_time_heatmap)
