case
    when $normalize(marketing_source) in ('gupshup', 'whtsapp') then 'WhatsApp'
    when $normalize(marketing_source) = 'whatsapp' and $normalize(marketing_medium) <> 'whatsapp' then 'WhatsApp'
    when $normalize(marketing_source) in ('email', 'emailer', 'newsletter')
        or $normalize(marketing_medium) in ('email', 'emailer', 'newsletter') then 'Email'
    when contains($normalize(marketing_source), 'rcs') or contains($normalize(marketing_medium), 'rcs') then 'RCS'
    when contains($normalize(marketing_source), 'push') then 'Push Notification'
end
