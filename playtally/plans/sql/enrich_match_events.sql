SELECT m.* REPLACE (
    coalesce(country_name, country) AS country,
    CASE WHEN user_a_info IS NOT NULL
         THEN struct_update(
             user_a_info, platform := upper(replace(user_a_info.platform, 'ß', 'SS'))
         )
    END AS user_a_info,
    CASE WHEN user_b_info IS NOT NULL
         THEN struct_update(
             user_b_info, platform := upper(replace(user_b_info.platform, 'ß', 'SS'))
         )
    END AS user_b_info
)
FROM match_events m
LEFT JOIN country_names ON country = country_code
