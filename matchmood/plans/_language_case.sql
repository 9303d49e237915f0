CASE code
    WHEN 'en' THEN 'English' WHEN 'hi' THEN 'Hindi' WHEN 'ar' THEN 'Arabic' WHEN 'bn' THEN 'Bengali'
    WHEN 'es' THEN 'Spanish' WHEN 'fr' THEN 'French' WHEN 'Web' THEN 'Web' WHEN 'it' THEN 'Italian'
    WHEN 'ja' THEN 'Japanese' WHEN 'ml' THEN 'Malayalam' WHEN 'mr' THEN 'Marathi' WHEN 'ms' THEN 'Malay'
    WHEN 'ta' THEN 'Tamil' WHEN 'te' THEN 'Telegu' WHEN 'ur' THEN 'Urdu' WHEN 'zh' THEN 'Chinese'
    ELSE 'Others'
END
