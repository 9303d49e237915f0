CASE
    WHEN contains(source, 'Instagram') THEN 'Instagram'
    WHEN contains(source, 'Web') THEN 'Web'
    WHEN contains(source, 'iPad') THEN 'iPad'
    WHEN contains(source, 'iPhone') THEN 'iPhone'
    WHEN contains(source, 'Android') THEN 'Android'
    WHEN contains(source, 'Windows Phone') THEN 'WindowsPhone'
    WHEN contains(source, 'i' || chr(927) || 'S') THEN 'i' || chr(927) || 'S'
    ELSE 'Others'
END
