with anchor as (from $campaign_anchor),
sold as (
    select master_campaign_name, sale_key, amount, invoice_date > last_day(sent_date) as late
    from $typed_invoices
    join anchor using (utm_key)
),
masters as (
    select *
    from (select master_campaign_name, sum(lead) as l, sum(cost) as c from anchor group by all) m,
    lateral (
        select count(distinct sale_key) filter (not late) as s0, count(distinct sale_key) filter (late) as s1,
            coalesce(sum(amount) filter (not late), 0) as r0, coalesce(sum(amount) filter (late), 0) as r1
        from sold
        where sold.master_campaign_name = m.master_campaign_name
    )
)
select master_campaign_name, metric_order, metric,
    early / nullif(early_base, 0) as current_value,
    late / nullif(late_base, 0) as rolling_value,
    if(metric_order = 6, null, rolling_value) as delta_value,
    whole / nullif(whole_base, 0) as total_value
from masters,
lateral (values
    (1, 'Lead', nullif(l, 0)::double, 1::double, null::double, 1::double, l::double, 1::double),
    (2, 'Cost', nullif(c, 0), 1, null, 1, c, 1),
    (3, 'Sale', nullif(s0, 0), 1, nullif(s1, 0), 1, s0 + s1, 1),
    (4, 'Revenue', nullif(r0, 0), 1, nullif(r1, 0), 1, r0 + r1, 1),
    (5, 'Current L2S', s0, l, null, 1, s0, l),
    (6, 'Rolling L2S', null, 1, nullif(s1, 0), l, s0 + s1, l),
    (7, 'ROAS', r0, c, if(r1 > 0, r1, null), c, r0 + r1, c),
    (8, 'AOV', r0, s0, r1, s1, r0 + r1, s0 + s1),
    (9, 'CPL', c, l, null, 1, c, l),
    (10, 'CPS', c, s0, null, 1, c, s0)
) metrics(metric_order, metric, early, early_base, late, late_base, whole, whole_base)
