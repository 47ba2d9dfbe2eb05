-- The 50 states by US Census region.
SELECT region, unnest(states) AS state
FROM (VALUES
    ('Northeast', [
        'Connecticut', 'Maine', 'Massachusetts', 'New Hampshire', 'New Jersey', 'New York',
        'Pennsylvania', 'Rhode Island', 'Vermont'
    ]),
    ('Midwest', [
        'Illinois', 'Indiana', 'Iowa', 'Kansas', 'Michigan', 'Minnesota', 'Missouri', 'Nebraska',
        'North Dakota', 'Ohio', 'South Dakota', 'Wisconsin'
    ]),
    ('South', [
        'Alabama', 'Arkansas', 'Delaware', 'Florida', 'Georgia', 'Kentucky', 'Louisiana',
        'Maryland', 'Mississippi', 'North Carolina', 'Oklahoma', 'South Carolina', 'Tennessee',
        'Texas', 'Virginia', 'West Virginia'
    ]),
    ('West', [
        'Alaska', 'Arizona', 'California', 'Colorado', 'Hawaii', 'Idaho', 'Montana', 'Nevada',
        'New Mexico', 'Oregon', 'Utah', 'Washington', 'Wyoming'
    ])
) AS regions(region, states)
