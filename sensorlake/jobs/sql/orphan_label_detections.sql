SELECT id, label_id, 'missing_label_id' AS reason FROM bronze WHERE label_id IS NULL
UNION ALL
SELECT id, label_id, 'unknown_label' FROM bronze b
WHERE label_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM species_labels l WHERE l.id = b.label_id)
