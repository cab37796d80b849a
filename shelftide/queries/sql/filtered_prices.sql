FROM (
    @named_observations
)
WHERE category IN ('Audio Gear', 'Kitchen Tools', 'Café Supplies')
  AND competitor_name IN ('Norvexa', 'Brimlow Mart', 'Ølvanta')
