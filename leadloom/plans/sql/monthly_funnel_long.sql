select month, month_label, channel, stage, sum(value)::bigint as value, stage_order
from (
    select month, month_label, channel,
        unnest(['Sent', 'Delivered', 'Opened', 'Clicked', 'Lead', 'Sale']) as stage,
        unnest([sent, delivered, opened, clicked, lead, sale]) as value,
        unnest([1, 2, 3, 4, 5, 6]) as stage_order
    from $monthly_channel_kpi
)
group by all
