-- The categories of the food system hierarchy that belong to agrifood systems.
SELECT fao_category_code FROM fao_category_dim WHERE top_level_category_code = 'A'
