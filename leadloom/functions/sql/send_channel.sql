case
    when contains(lower($0), 'gupshup') or contains(lower($0), 'whatsapp') then 'WhatsApp'
    when contains(lower($0), 'email') then 'Email'
    when contains(lower($0), 'rcs') then 'RCS'
    when contains(lower($0), 'push') then 'Push Notification'
end
