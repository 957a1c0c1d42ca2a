select s.channel as raw_channel, $send_channel(s.channel) as channel, count(*) as send_count,
    sum(sent)::bigint as sent, sum(cost) as cost
from $clean_campaigns s
group by s.channel
