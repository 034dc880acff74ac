"""Spanish word lists, lowercased and with accents stripped."""

# Articles, prepositions, pronouns, auxiliary verbs and common greeting and sign-off words.
STOP_WORDS = """
    a acerca al algo algun alguna ante antes aqui asi asunto atentamente aun buen buenas buenos cada como con
    contra cordial cordialmente cual cuando de del desde despues dia dias donde dos durante e el ella ellas
    ellos en entre era es esa esas ese eso esos esta estaba estan estas este esto estos estoy favor fue fueron
    fwd gracias ha habia hace hacia hago han hasta hay he hola hubo la las le les lo los luego mas me mi mis
    mucho muy nada nadie ni no noches nos nosotros nuestra nuestro o otra otras otro otros para pero poco por
    porque puede pueden pues que quien re saludo saludos se sea segun ser si sin sobre solo son soy su sus
    tambien tan tardes te tengo tiene tienen toda todas todo todos tu un una unas uno unos usted ustedes va van
    y ya yo
""".split()

NEGATIONS = "jamas lejos nada nadie ni ningun ninguna no nunca poco sin tampoco".split()

# Conjunctions that begin a new clause.
CONJUNCTIONS = "aunque e pero porque pues sino y".split()

# Forms of "to be" and "to have" that extend a negation's scope to a negative word, as in "no hubo demora".
LINKING_VERBS = "era es esta estoy estuvo fue fueron habia hay hubo son tengo tiene tuve tuvimos".split()

# Stems that express a request, obligation or wish. The text after them describes a desired state, not a fact.
DEMAND_STEMS = """
    debe dese esper exig exij gustaria merec merezc necesit ojala pedi pido podria propon quer quier quisier reclam
    requer requier rueg seria solicit sugier urge
""".split()
DEMAND_PHRASES = (
    "hace falta",
    "hay que",
    "para que",
    "por favor",
    "que sea",
    "tiene que",
    "tienen que",
)

# Greetings, sign-offs and polite set phrases, which carry no sentiment.
COURTESIES = (
    "buen dia",
    "buena tarde",
    "buena noche",
    "feliz dia",
    "feliz tarde",
    "feliz noche",
    "esten bien",
    "este bien",
    "encuentre bien",
    "encuentren bien",
    "amable atencion",
    "amable colaboracion",
    "amable respuesta",
    "tan amable de",
    "tan amables de",
    "si bien",
    "mas bien",
    "sin duda",
    "sin embargo",
)

# General-purpose sentiment lexicons. Words for a requested outcome, such as a quick answer, count as neutral.
POSITIVE_WORDS = """
    admirable agradable amabilidad amable amables bien buen buena bueno complacida complacido conforme
    contenta contento eficiente eficientes ejemplar encantada encantado estupenda estupendo excelente
    excelentes felicitaciones felicitar felicito feliz funciona genial impecable magnifica magnifico
    maravillosa maravilloso perfecta perfecto resolvieron satisfecha satisfecho solucionaron
""".split()

NEGATIVE_WORDS = """
    abandonada abandonado abandono abuso absurdo cansada cansado danada danado dano danos decepcion
    decepcionada decepcionado deficiente demora demoras desastre engano error errores estafa falla fallas
    falta fraude grave grosera grosero harta harto horrible inaceptable inconforme incumplieron
    incumplimiento indignada indignado indignante injusta injusto insoportable irrespeto lamentable mal mala
    malo maltrato molesta molestia molesto negaron negligencia nego peligro peor perjuicio pesima pesimo
    problema problemas queja reclamo retraso riesgo terrible verguenza
""".split()
