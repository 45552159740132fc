-- The keywords of the product categories, in order of precedence.
WITH keyword_groups(precedence, category, keywords) AS (VALUES
    (1, 'Christmas', ['christmas', 'xmas', 'advent', 'santa', 'reindeer']),
    (2, 'Bags & Wrap', ['bag', 'shopper', 'satchel', 'lunch box', 'wrap']),
    (3, 'Candles & Lighting', ['candle', 't-light', 'tealight', 'tea light', 'lantern', 'light holder']),
    (4, 'Kitchen & Dining',
     ['mug', 'plate', 'bowl', 'cutlery', 'teapot', 'jug', 'cake', 'baking', 'kitchen', 'apron', 'jar', 'tin']),
    (5, 'Garden & Outdoor', ['garden', 'planter', 'watering', 'bird', 'flower', 'herb']),
    (6, 'Stationery & Craft', ['card', 'notebook', 'pencil', 'pen ', 'chalk', 'sticker', 'crayon', 'paper']),
    (7, 'Toys & Games', ['toy', 'game', 'puzzle', 'doll', 'skittle', 'playhouse', 'bunting', 'child']),
    (8, 'Home Decor',
     ['cushion', 'frame', 'clock', 'mirror', 'hook', 'doormat', 'cabinet', 'drawer', 'sign', 'heart', 'decoration',
      'ornament']),
    (9, 'Jewellery & Accessories', ['necklace', 'bracelet', 'earring', 'ring', 'scarf', 'jewel', 'purse'])
)
SELECT precedence, category, unnest(keywords) AS keyword FROM keyword_groups
